WITH days AS (SELECT DISTINCT wiki, "user", timestamp // 86400 AS day FROM edit_archive WHERE timestamp > 0 AND bot IS NOT TRUE AND "user" != ''),
seen AS (SELECT *, min(day) OVER (PARTITION BY wiki, "user") AS first_day FROM days)
SELECT wiki, first_day, day - first_day, max(count(*) FILTER (day = first_day)) OVER (PARTITION BY wiki, first_day), count(*) FROM seen GROUP BY wiki, first_day, day
