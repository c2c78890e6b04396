WITH known AS (
  SELECT * FROM inspection WHERE load_dt < TIMESTAMPTZ '2020-07-01 00:00:00+00'
), chosen AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC NULLS LAST, case_mod_date DESC NULLS LAST,
                                 close_case_date DESC NULLS LAST, site_state ASC NULLS FIRST, estab_name ASC NULLS FIRST,
                                 site_address ASC NULLS FIRST, site_zip ASC NULLS FIRST,
                             reporting_id ASC NULLS FIRST, site_city ASC NULLS FIRST, owner_type ASC NULLS FIRST, insp_type ASC NULLS FIRST,
                             insp_scope ASC NULLS FIRST, safety_hlth ASC NULLS FIRST, naics_code ASC NULLS FIRST, nr_in_estab ASC NULLS FIRST,
                             open_date ASC NULLS FIRST, source_shard ASC NULLS FIRST) AS rn
    FROM known WHERE activity_nr IS NOT NULL
  ) WHERE rn = 1
)
SELECT activity_nr, open_date, site_state, CAST(DATE '2020-06-30' - open_date AS INTEGER) AS days_open
FROM chosen
WHERE open_date <= DATE '2020-06-30' AND (close_case_date IS NULL OR close_case_date > DATE '2020-06-30')
