SELECT (row_number() OVER (ORDER BY edit_count DESC, wiki ASC NULLS LAST))::INTEGER AS rank, coalesce(wiki, '') AS wiki, edit_count::VARCHAR AS edit_count FROM (SELECT * FROM (SELECT wiki, sum(edit_count)::BIGINT AS edit_count FROM (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)) GROUP BY wiki) ORDER BY edit_count DESC, wiki ASC NULLS LAST LIMIT 15)
