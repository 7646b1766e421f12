SELECT wiki, rank, "user", total_edits FROM (SELECT wiki, "user", total_edits, (row_number() OVER (PARTITION BY wiki ORDER BY total_edits DESC, "user" ASC NULLS LAST))::INTEGER AS rank FROM (SELECT wiki, "user", count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki, "user")) WHERE rank <= 10
