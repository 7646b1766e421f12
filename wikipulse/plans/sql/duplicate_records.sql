SELECT title, wiki, "user", bot, type, namespace, "timestamp", server_name, year, month, day, count(*)::BIGINT AS copies FROM edit_archive GROUP BY ALL HAVING count(*) >= 2
