SELECT year, month, day, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY year, month, day
