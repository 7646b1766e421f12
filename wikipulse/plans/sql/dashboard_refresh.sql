SELECT 'history' AS panel, (row_number() OVER (ORDER BY value DESC, wiki ASC NULLS LAST))::INTEGER AS rank, wiki, value, source, greatest(value * 100 // max(value) OVER (), 1)::INTEGER AS pct FROM (SELECT * FROM (SELECT wiki, total_edits AS value, 'batch' AS source FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki)) ORDER BY value DESC, wiki ASC NULLS LAST LIMIT 15)
UNION ALL
SELECT 'live' AS panel, (row_number() OVER (ORDER BY value DESC, wiki ASC NULLS LAST))::INTEGER AS rank, wiki, value, source, greatest(value * 100 // max(value) OVER (), 1)::INTEGER AS pct FROM (SELECT * FROM (SELECT wiki, edit_count AS value, 'speed' AS source FROM (SELECT wiki, sum(edit_count)::BIGINT AS edit_count FROM (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)) GROUP BY wiki)) ORDER BY value DESC, wiki ASC NULLS LAST LIMIT 15)
UNION ALL
SELECT 'merged' AS panel, (row_number() OVER (ORDER BY value DESC, wiki ASC NULLS LAST, source ASC NULLS LAST))::INTEGER AS rank, wiki, value, source, greatest(value * 100 // max(value) OVER (), 1)::INTEGER AS pct FROM (SELECT * FROM (SELECT * FROM (SELECT wiki, total_edits AS value, 'batch' AS source FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki)) UNION ALL SELECT * FROM (SELECT wiki, edit_count AS value, 'speed' AS source FROM (SELECT wiki, sum(edit_count)::BIGINT AS edit_count FROM (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)) GROUP BY wiki))) ORDER BY value DESC, wiki ASC NULLS LAST, source ASC NULLS LAST LIMIT 20)
