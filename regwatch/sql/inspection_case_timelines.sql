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
), v AS (
  SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                               ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                        delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
  FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
), events AS (
  SELECT activity_nr, open_date AS event_date, 1 AS kind, 'opened' AS event, NULL AS citation_id, NULL::DOUBLE AS amount FROM i
  UNION SELECT activity_nr, close_case_date, 5, 'closed', NULL, NULL FROM i
  UNION SELECT activity_nr, issuance_date, 2, 'cited', citation_id, initial_penalty FROM v
  UNION SELECT activity_nr, abate_date, 4, 'abatement_due', citation_id, NULL FROM v
  UNION SELECT activity_nr, hist_date, 3, 'penalty', citation_id, hist_penalty FROM violation_event
  UNION SELECT rel_insp_nr, event_date, 0, 'accident', NULL, NULL FROM accident_injury JOIN accident USING (summary_nr)
)
SELECT activity_nr, CAST(ROW_NUMBER() OVER w AS INTEGER) AS seq, event_date, event, citation_id, amount,
       CAST(event_date - lag(event_date) OVER w AS INTEGER) AS days_since_previous
FROM events WHERE event_date IS NOT NULL AND activity_nr IS NOT NULL
WINDOW w AS (PARTITION BY activity_nr ORDER BY event_date, kind, citation_id NULLS FIRST, amount NULLS FIRST)
