SELECT 'inspection' AS dataset, (SELECT COUNT(*) FROM inspection) AS rows,
       (SELECT COUNT(*) FROM inspection) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inspection)) AS extra_copies,
       (SELECT COUNT(*) FROM (SELECT activity_nr FROM (SELECT DISTINCT * FROM inspection) GROUP BY activity_nr HAVING COUNT(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'violation', (SELECT COUNT(*) FROM violation),
       (SELECT COUNT(*) FROM violation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM violation)),
       (SELECT COUNT(*) FROM (SELECT activity_nr, citation_id FROM (SELECT DISTINCT * FROM violation) GROUP BY activity_nr, citation_id HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'violation_gen_duty_std', (SELECT COUNT(*) FROM violation_gen_duty_std),
       (SELECT COUNT(*) FROM violation_gen_duty_std) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM violation_gen_duty_std)),
       (SELECT COUNT(*) FROM (SELECT activity_nr, citation_id, line_nr FROM (SELECT DISTINCT * FROM violation_gen_duty_std) GROUP BY activity_nr, citation_id, line_nr HAVING COUNT(*) >= 2))
