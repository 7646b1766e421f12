SELECT (row_number() OVER (ORDER BY total_edits DESC, wiki ASC NULLS LAST))::INTEGER AS position, wiki, total_edits FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki)
