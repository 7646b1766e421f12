WITH a AS (SELECT epoch_ms((SELECT max(window_start) + INTERVAL 1 MINUTE FROM speed_snapshots)) // 1000 AS as_of),
arch AS (SELECT wiki, count(*)::BIGINT AS archive_edits FROM edit_archive, a WHERE "timestamp" >= as_of - 300 AND "timestamp" < as_of GROUP BY wiki),
live AS (SELECT wiki, arg_max(edit_count, epoch)::BIGINT AS edit_count FROM speed_snapshots WHERE window_end = (SELECT max(window_start) + INTERVAL 1 MINUTE FROM speed_snapshots) GROUP BY wiki),
u AS (SELECT wiki, edit_count AS live_edits, 0 AS archive_edits FROM live UNION ALL SELECT wiki, 0, archive_edits FROM arch)
SELECT wiki, sum(live_edits)::BIGINT AS live_edits, sum(archive_edits)::BIGINT AS archive_edits, (sum(live_edits) - sum(archive_edits))::BIGINT AS difference FROM u GROUP BY wiki
