WITH chosen AS (
  SELECT dataset, MAX(snapshot_date) AS snapshot_date FROM landed_files
  WHERE snapshot_date BETWEEN DATE '2022-01-19' AND DATE '2022-01-20'
  GROUP BY dataset
)
SELECT l.dataset, l.snapshot_date, l.path, l.shard
FROM landed_files l JOIN chosen c ON c.dataset = l.dataset AND c.snapshot_date = l.snapshot_date
