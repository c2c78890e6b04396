WITH i AS (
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
), inj AS (
  SELECT j.*, a.fatality FROM accident_injury j LEFT JOIN accident a ON a.summary_nr = j.summary_nr
  WHERE j.rel_insp_nr IS NOT NULL
)
SELECT inj.rel_insp_nr AS activity_nr, COUNT(*) AS injured, COUNT(*) FILTER (WHERE degree_of_inj = 1) AS fatal,
       COUNT(DISTINCT inj.summary_nr) AS accidents,
       COUNT(DISTINCT inj.summary_nr) FILTER (WHERE fatality = 'X') AS fatal_accidents,
       ANY_VALUE(i.site_state) AS site_state, ANY_VALUE(i.open_date) AS open_date
FROM inj LEFT JOIN i ON i.activity_nr = inj.rel_insp_nr
GROUP BY inj.rel_insp_nr
