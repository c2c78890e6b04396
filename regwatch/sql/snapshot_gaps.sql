WITH span AS (SELECT MIN(snapshot_date) AS lo, MAX(snapshot_date) AS hi FROM landed_files),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
ds AS (SELECT DISTINCT dataset FROM landed_files),
present AS (SELECT DISTINCT dataset, snapshot_date FROM landed_files)
SELECT ds.dataset, days.day,
       EXISTS (SELECT 1 FROM present p WHERE p.dataset = ds.dataset AND p.snapshot_date = days.day - 1) AS fallback
FROM ds, days
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.dataset = ds.dataset AND p.snapshot_date = days.day)
