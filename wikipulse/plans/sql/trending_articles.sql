WITH bounds AS (SELECT ((max("timestamp") // 60) + 1) * 60 AS as_of FROM edit_archive WHERE "timestamp" > 0)
SELECT wiki, title, count(*)::BIGINT AS recent_edits FROM edit_archive, bounds
WHERE "timestamp" > 0 AND namespace = 0 AND "timestamp" >= as_of - 300 AND "timestamp" < as_of
GROUP BY wiki, title ORDER BY recent_edits DESC, wiki ASC NULLS LAST, title ASC NULLS LAST LIMIT 15
