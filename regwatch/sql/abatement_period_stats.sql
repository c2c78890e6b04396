WITH v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                                 ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                          delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
    FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
), d AS (
  SELECT viol_type, CAST(year(issuance_date) AS INTEGER) AS year, CAST(abate_date - issuance_date AS INTEGER) AS days
  FROM v WHERE abate_date IS NOT NULL AND issuance_date IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY viol_type, year ORDER BY days) AS pos, COUNT(*) OVER (PARTITION BY viol_type, year) AS n FROM d
)
SELECT viol_type, year, MAX(n) AS n,
       MAX(days) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_days,
       MAX(days) AS max_days, COUNT(*) FILTER (WHERE days = 0) AS same_day
FROM r GROUP BY viol_type, year
