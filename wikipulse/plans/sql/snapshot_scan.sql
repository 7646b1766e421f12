SELECT * FROM (SELECT epoch, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, wiki, edit_count FROM speed_snapshots) WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)
