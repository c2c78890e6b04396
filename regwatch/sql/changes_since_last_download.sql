WITH i AS (
  SELECT *, load_dt < TIMESTAMPTZ '2020-01-01 00:00:00+00' AS old, load_dt < TIMESTAMPTZ '2021-01-01 00:00:00+00' AS known FROM inspection
), versions AS (
  SELECT activity_nr, close_case_date, old, known,
         ROW_NUMBER() OVER (PARTITION BY activity_nr, known ORDER BY load_dt DESC, case_mod_date DESC NULLS LAST, close_case_date DESC NULLS LAST) AS now_rank,
         ROW_NUMBER() OVER (PARTITION BY activity_nr, old ORDER BY load_dt DESC, case_mod_date DESC NULLS LAST, close_case_date DESC NULLS LAST) AS old_rank
  FROM i
), cases AS (
  SELECT n.activity_nr, CASE WHEN o.activity_nr IS NULL THEN 'new'
                             WHEN o.close_case_date IS NULL AND n.close_case_date IS NOT NULL THEN 'closed'
                             WHEN o.close_case_date IS NOT NULL AND n.close_case_date IS NULL THEN 'reopened' ELSE 'updated' END AS change
  FROM (SELECT * FROM versions WHERE known AND now_rank = 1) n
  LEFT JOIN (SELECT * FROM versions WHERE old AND old_rank = 1) o USING (activity_nr)
), v AS (
  SELECT *, load_dt < TIMESTAMPTZ '2020-01-01 00:00:00+00' AS old FROM violation WHERE load_dt < TIMESTAMPTZ '2021-01-01 00:00:00+00'
), citations AS (
  SELECT activity_nr, COUNT(*) AS n FROM (
    SELECT activity_nr, citation_id FROM v WHERE citation_id IS NOT NULL GROUP BY ALL HAVING NOT bool_or(old)) GROUP BY activity_nr
), e AS (
  SELECT DISTINCT * FROM violation_event
  WHERE load_dt >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND load_dt < TIMESTAMPTZ '2021-01-01 00:00:00+00'
), events AS (
  SELECT activity_nr, COUNT(*) AS n FROM e GROUP BY activity_nr
), touched AS (
  SELECT activity_nr FROM i WHERE known AND NOT old UNION SELECT activity_nr FROM v WHERE NOT old UNION SELECT activity_nr FROM e
)
SELECT activity_nr, change, COALESCE(citations.n, 0) AS new_citations, COALESCE(events.n, 0) AS penalty_events
FROM touched LEFT JOIN cases USING (activity_nr) LEFT JOIN citations USING (activity_nr) LEFT JOIN events USING (activity_nr)
