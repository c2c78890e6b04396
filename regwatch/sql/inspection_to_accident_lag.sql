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
), pairs AS (
  SELECT DISTINCT summary_nr, rel_insp_nr AS activity_nr FROM accident_injury WHERE rel_insp_nr IS NOT NULL
), dated AS (
  SELECT upper(trim(i.site_state)) AS state, CAST(year(a.event_date) AS INTEGER) AS year,
         CAST(i.open_date - a.event_date AS INTEGER) AS lag
  FROM pairs p JOIN accident a ON a.summary_nr = p.summary_nr JOIN i ON i.activity_nr = p.activity_nr
  WHERE a.event_date IS NOT NULL AND i.open_date IS NOT NULL
)
SELECT state, year, COUNT(*) AS pairs, AVG(lag) AS avg_lag_days, MAX(lag) AS max_lag_days,
       COUNT(*) FILTER (WHERE lag <= 7) AS within_week
FROM dated GROUP BY state, year
