SELECT server_name, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY server_name
