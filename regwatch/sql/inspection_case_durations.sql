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
)
SELECT insp_type, CAST(year(open_date) AS INTEGER) AS year, COUNT(*) AS inspections, COUNT(close_case_date) AS closed,
       AVG(close_case_date - open_date) AS avg_days, CAST(MAX(close_case_date - open_date) AS INTEGER) AS max_days
FROM i WHERE open_date IS NOT NULL
GROUP BY 1, 2
