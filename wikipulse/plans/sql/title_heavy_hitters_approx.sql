WITH t AS (SELECT wiki, title FROM edit_archive WHERE "timestamp" > 0)
SELECT wiki, title, count(*)::BIGINT AS est_edits FROM t GROUP BY wiki, title
HAVING count(*) >= 0.001 * (SELECT count(*) FROM t)
