SELECT * FROM (SELECT wiki, total_edits, 'batch' AS source FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki) UNION ALL SELECT wiki, edit_count AS total_edits, 'speed' AS source FROM (SELECT wiki, sum(edit_count)::BIGINT AS edit_count FROM (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)) GROUP BY wiki))
