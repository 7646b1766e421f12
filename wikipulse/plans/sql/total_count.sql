SELECT count(*)::BIGINT AS total_edits FROM edit_archive
