SELECT namespace, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY namespace
