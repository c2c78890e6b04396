WITH ids AS (SELECT DISTINCT activity_nr FROM inspection),
c AS (
  SELECT 'violation' AS dataset, activity_nr AS id FROM violation
  UNION ALL SELECT 'violation_gen_duty_std', activity_nr FROM violation_gen_duty_std
  UNION ALL SELECT 'violation_event', activity_nr FROM violation_event
  UNION ALL SELECT 'accident_injury', rel_insp_nr FROM accident_injury
)
SELECT dataset,
       COUNT(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT activity_nr FROM ids WHERE activity_nr IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT activity_nr FROM ids WHERE activity_nr IS NOT NULL)) AS orphan_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids
FROM c GROUP BY dataset
