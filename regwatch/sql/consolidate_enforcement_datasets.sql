WITH chosen AS (
  SELECT DISTINCT dataset FROM landed_files WHERE snapshot_date BETWEEN DATE '2022-01-19' AND DATE '2022-01-20'
), counts AS (
  SELECT 'accident' AS dataset, COUNT(*) AS rows FROM accident
  UNION ALL SELECT 'accident_abstract', COUNT(*) FROM accident_abstract
  UNION ALL SELECT 'accident_injury', COUNT(*) FROM accident_injury
  UNION ALL SELECT 'inspection', COUNT(*) FROM inspection
  UNION ALL SELECT 'violation', COUNT(*) FROM violation
  UNION ALL SELECT 'violation_event', COUNT(*) FROM violation_event
  UNION ALL SELECT 'violation_gen_duty_std', COUNT(*) FROM violation_gen_duty_std
)
SELECT dataset, rows FROM counts WHERE dataset IN (SELECT dataset FROM chosen)
