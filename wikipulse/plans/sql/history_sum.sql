SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki
