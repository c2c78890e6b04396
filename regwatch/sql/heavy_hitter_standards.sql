SELECT standard, COUNT(*) AS estimated_rows FROM violation
WHERE standard IS NOT NULL
GROUP BY standard
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM violation)
