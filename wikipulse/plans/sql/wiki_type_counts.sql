SELECT wiki, type, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki, type
