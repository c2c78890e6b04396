WITH v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                                 ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                          delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
    FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
)
SELECT activity_nr, COUNT(*) AS citations,
       COUNT(*) FILTER (WHERE viol_type = 'S') AS serious,
       COUNT(*) FILTER (WHERE viol_type = 'W') AS willful,
       COUNT(*) FILTER (WHERE viol_type = 'R') AS "repeat",
       COALESCE(SUM(initial_penalty), 0) AS initial_total,
       COALESCE(SUM(current_penalty), 0) AS current_total
FROM v GROUP BY activity_nr
