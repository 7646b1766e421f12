SELECT year, month, day, wiki, count(*) AS new_edits, sum(count(*)) OVER (PARTITION BY wiki ORDER BY year, month, day)::BIGINT AS total_edits
FROM edit_archive GROUP BY year, month, day, wiki
