SELECT wiki, total_edits FROM (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki) ORDER BY total_edits DESC, wiki ASC NULLS LAST LIMIT 15
