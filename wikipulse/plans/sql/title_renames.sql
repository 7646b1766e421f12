WITH RECURSIVE moves AS (
    SELECT min(entry_id) AS id, wiki, title, target, timestamp AS at FROM page_log
    WHERE log_type = 'move' AND timestamp > 0 AND wiki <> '' AND title <> '' AND target <> '' AND target <> title
    GROUP BY wiki, title, target, timestamp, user, log_type, log_action),
next AS (SELECT a.id, arg_min(b.id, (b.at, b.id)) AS next FROM moves a JOIN moves b ON b.wiki = a.wiki AND b.title = a.target AND (b.at, b.id) > (a.at, a.id) GROUP BY a.id),
walk AS (SELECT id, id AS last, 0 AS steps FROM moves UNION ALL SELECT w.id, n.next, steps + 1 FROM walk w JOIN next n ON n.id = w.last),
ends AS (SELECT w.id, arg_max(m.target, steps) AS current FROM walk w JOIN moves m ON m.id = w.last GROUP BY w.id),
events AS (SELECT row_number() OVER () AS e, wiki, title, timestamp AS t FROM edit_archive WHERE timestamp > 0),
owned AS (SELECT e, arg_min(m.id, (m.at, m.id)) AS id FROM events v JOIN moves m ON m.wiki = v.wiki AND m.title = v.title AND m.at >= v.t GROUP BY e),
placed AS (SELECT v.wiki, coalesce(current, title) AS page, o.id FROM events v LEFT JOIN owned o USING (e) LEFT JOIN ends ON ends.id = o.id),
pages AS (SELECT wiki, page, count(*) AS n FROM placed GROUP BY ALL),
own AS (SELECT id, count(*) AS n FROM placed GROUP BY ALL)
SELECT m.id, m.wiki, m.title, m.target, m.at, current, coalesce(own.n, 0), coalesce(pages.n, 0)
FROM moves m JOIN ends USING (id) LEFT JOIN own ON own.id = m.id LEFT JOIN pages ON pages.wiki = m.wiki AND page = current
