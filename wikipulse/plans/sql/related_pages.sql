WITH as_of AS (SELECT max(timestamp) // 60 * 60 + 60 AS t FROM edit_archive WHERE timestamp > 0),
trending AS (SELECT wiki, title FROM edit_archive, as_of WHERE timestamp > 0 AND timestamp >= t - 300 AND timestamp < t
             GROUP BY ALL ORDER BY count(*) DESC, wiki NULLS LAST, title NULLS LAST LIMIT 15),
editors AS (SELECT DISTINCT wiki, title, user AS u FROM edit_archive WHERE user <> '' AND bot IS DISTINCT FROM true),
sizes AS (SELECT wiki, title, count(*) AS n FROM editors GROUP BY ALL),
shared AS (SELECT t.wiki, t.title, o.wiki AS rw, o.title AS rt, count(*) AS n
           FROM trending t JOIN editors e ON e.wiki IS NOT DISTINCT FROM t.wiki AND e.title IS NOT DISTINCT FROM t.title
           JOIN editors o ON o.u = e.u AND (o.wiki IS DISTINCT FROM t.wiki OR o.title IS DISTINCT FROM t.title) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY wiki, title ORDER BY n DESC, rw NULLS LAST, rt NULLS LAST) AS r FROM shared QUALIFY r <= 10)
SELECT k.wiki, k.title, r::INT AS rank, rw AS related_wiki, rt AS related_title, k.n AS shared_editors, s.n AS related_editors
FROM ranked k JOIN sizes s ON s.wiki IS NOT DISTINCT FROM rw AND s.title IS NOT DISTINCT FROM rt
