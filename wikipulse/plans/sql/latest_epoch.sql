SELECT (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)::BIGINT AS epoch
