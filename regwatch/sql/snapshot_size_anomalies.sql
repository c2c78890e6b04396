WITH days AS (
  SELECT dataset, shard, snapshot_date, arg_max(size_bytes, path) AS size_bytes FROM landed_files GROUP BY ALL
), near AS (
  SELECT dataset, shard, snapshot_date,
         lag(size_bytes) OVER w AS previous_bytes, lead(size_bytes) OVER w AS next_bytes
  FROM days WINDOW w AS (PARTITION BY dataset, shard ORDER BY snapshot_date)
), sized AS (
  SELECT f.path, f.dataset, f.shard, f.snapshot_date, f.size_bytes, n.previous_bytes, n.next_bytes,
         CASE WHEN f.size_bytes > 2 * greatest(n.previous_bytes, n.next_bytes) THEN 'larger'
              WHEN 2 * f.size_bytes < least(n.previous_bytes, n.next_bytes) THEN 'smaller' END AS direction
  FROM landed_files f JOIN near n
    ON f.dataset = n.dataset AND f.shard IS NOT DISTINCT FROM n.shard AND f.snapshot_date = n.snapshot_date
)
SELECT * FROM sized WHERE direction IS NOT NULL
