SELECT (row_number() OVER (ORDER BY total_edits DESC, wiki ASC NULLS LAST))::INTEGER AS rank, coalesce(wiki, '') AS wiki, total_edits::VARCHAR AS total_edits FROM (SELECT * FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki) ORDER BY total_edits DESC, wiki ASC NULLS LAST LIMIT 15)
