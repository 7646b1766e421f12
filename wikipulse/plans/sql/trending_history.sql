WITH minutes AS (SELECT timestamp // 60 * 60 AS m, wiki, title, count(*) AS n FROM edit_archive WHERE timestamp > 0 GROUP BY ALL),
windows AS (SELECT m + i * 60 AS as_of, wiki, title, sum(n) AS n FROM minutes, range(1, 6) t(i) GROUP BY ALL),
boards AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY n DESC, wiki NULLS LAST, title NULLS LAST) AS r FROM windows QUALIFY r <= 15),
stays AS (SELECT *, as_of - 60 * row_number() OVER (PARTITION BY wiki, title ORDER BY as_of) AS stay FROM boards),
runs AS (SELECT wiki, title, stay, count(*) AS n, min(r) AS r, max(n) AS peak, min(as_of) AS a, max(as_of) AS b FROM stays GROUP BY ALL)
SELECT wiki, title, sum(n)::BIGINT, min(r)::INT, max(peak)::BIGINT, min(a), max(b), max(n) FROM runs GROUP BY ALL
