SELECT 'ok' AS status, (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)::BIGINT AS latest_epoch
