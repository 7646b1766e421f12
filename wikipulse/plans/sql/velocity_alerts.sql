WITH b AS (SELECT ((max("timestamp") // 60) + 1) * 60 AS as_of, (min("timestamp") // 60) * 60 AS lo
           FROM edit_archive WHERE "timestamp" > 0),
e AS (SELECT wiki, title, "timestamp" AS ts FROM edit_archive WHERE "timestamp" > 0),
w AS (SELECT wiki, title, ts // 60 * 60 - 60 * i AS w, count(*) AS edits
      FROM (SELECT wiki, title, ts, unnest(range(5)) AS i FROM e, b WHERE ts >= as_of - 3600 - 300 AND ts < as_of), b
      WHERE ts // 60 * 60 - 60 * i + 300 <= as_of AND ts // 60 * 60 - 60 * i + 300 > as_of - 3600
      GROUP BY wiki, title, ts // 60 * 60 - 60 * i),
h AS (SELECT wiki, title, count(*) AS history_edits FROM e, b WHERE ts >= lo AND ts < as_of - 3600 GROUP BY wiki, title),
hot AS (SELECT w.wiki, w.title, w.w, w.edits,
               (w.edits::DOUBLE * (as_of - 3600 - lo)::DOUBLE) / (greatest(coalesce(h.history_edits, 0), 1)::DOUBLE * 300) AS ratio
        FROM w LEFT JOIN h ON w.wiki IS NOT DISTINCT FROM h.wiki AND w.title IS NOT DISTINCT FROM h.title, b
        WHERE as_of - 3600 - lo > 0),
q AS (SELECT * FROM hot WHERE edits >= 3 AND ratio >= 4.0),
r AS (SELECT *, w // 60 - row_number() OVER (PARTITION BY wiki, title ORDER BY w) AS run FROM q)
SELECT wiki, title, make_timestamp(min(w) * 1000000) AS alert_start, make_timestamp((max(w) + 300) * 1000000) AS alert_end,
       count(*)::BIGINT AS windows, max(edits)::BIGINT AS peak_edits, max(ratio) AS peak_ratio
FROM r GROUP BY wiki, title, run HAVING count(*) >= 3
