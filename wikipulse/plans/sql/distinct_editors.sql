SELECT wiki, count(DISTINCT CASE WHEN "user" <> '' THEN "user" END)::BIGINT AS editors FROM edit_archive GROUP BY wiki
