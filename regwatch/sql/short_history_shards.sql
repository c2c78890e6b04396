SELECT dataset, snapshot_date, path, shard FROM landed_files
WHERE NOT COALESCE((dataset = 'inspection' AND shard < 3) OR (dataset = 'violation_event' AND shard < 8)
                   OR (dataset = 'violation' AND shard < 11), FALSE)
