SELECT wiki, title, count(*)::BIGINT AS total_edits, min(CASE WHEN "timestamp" > 0 THEN "timestamp" END) AS first_seen, max(CASE WHEN "timestamp" > 0 THEN "timestamp" END) AS last_seen FROM edit_archive GROUP BY wiki, title
