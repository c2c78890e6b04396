WITH v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                                 ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                          delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
    FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
), i AS (
  SELECT * FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY activity_nr) AS versions,
           ROW_NUMBER() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC NULLS LAST, case_mod_date DESC NULLS LAST,
                              close_case_date DESC NULLS LAST, site_state ASC NULLS FIRST, estab_name ASC NULLS FIRST,
                              site_address ASC NULLS FIRST, site_zip ASC NULLS FIRST,
                             reporting_id ASC NULLS FIRST, site_city ASC NULLS FIRST, owner_type ASC NULLS FIRST, insp_type ASC NULLS FIRST,
                             insp_scope ASC NULLS FIRST, safety_hlth ASC NULLS FIRST, naics_code ASC NULLS FIRST, nr_in_estab ASC NULLS FIRST,
                             open_date ASC NULLS FIRST, source_shard ASC NULLS FIRST) AS rn
    FROM inspection WHERE activity_nr IS NOT NULL
  ) WHERE rn = 1
)
SELECT upper(trim(i.site_state)) AS state, CAST(year(v.issuance_date) AS INTEGER) AS year, COUNT(*) AS citations,
       COALESCE(SUM(v.initial_penalty), 0) AS initial_total,
       COALESCE(SUM(v.current_penalty), 0) AS current_total,
       COUNT(*) FILTER (WHERE v.current_penalty < v.initial_penalty) AS reduced
FROM v JOIN i ON i.activity_nr = v.activity_nr
WHERE i.site_state IS NOT NULL
GROUP BY 1, 2
