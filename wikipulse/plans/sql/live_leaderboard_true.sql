SELECT (row_number() OVER (ORDER BY edit_count DESC, wiki ASC NULLS LAST))::INTEGER AS rank, wiki, edit_count, greatest(edit_count * 100 // max(edit_count) OVER (), 1)::INTEGER AS pct FROM (SELECT * FROM (SELECT wiki, arg_max(edit_count, epoch)::BIGINT AS edit_count FROM speed_snapshots WHERE window_end = (SELECT max(window_start) + INTERVAL 1 MINUTE FROM speed_snapshots) GROUP BY wiki) ORDER BY edit_count DESC, wiki ASC NULLS LAST LIMIT 15)
