SELECT * FROM (SELECT wiki, arg_max(edit_count, epoch)::BIGINT AS edit_count FROM speed_snapshots WHERE window_end = (SELECT max(window_start) + INTERVAL 1 MINUTE FROM speed_snapshots) GROUP BY wiki)
