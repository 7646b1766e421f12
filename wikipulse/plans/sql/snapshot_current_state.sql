SELECT window_start, arg_max(window_end, epoch) AS window_end, wiki, max(epoch) AS epoch, arg_max(edit_count, epoch) AS edit_count FROM (SELECT epoch, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, wiki, edit_count FROM speed_snapshots) GROUP BY window_start, wiki
