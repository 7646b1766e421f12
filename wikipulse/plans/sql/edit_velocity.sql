WITH bounds AS (SELECT ((max("timestamp") // 60) + 1) * 60 AS as_of, (min("timestamp") // 60) * 60 AS lo FROM edit_archive WHERE "timestamp" > 0),
agg AS (SELECT wiki, title,
  count(*) FILTER (WHERE "timestamp" >= as_of - 300 AND "timestamp" < as_of)::BIGINT AS recent_edits,
  count(*) FILTER (WHERE "timestamp" >= lo AND "timestamp" < as_of - 300)::BIGINT AS history_edits,
  any_value(as_of) AS as_of, any_value(lo) AS lo
  FROM edit_archive, bounds WHERE "timestamp" > 0 GROUP BY wiki, title),
vel AS (SELECT wiki, title, recent_edits, history_edits,
  CASE WHEN history_edits > 0 THEN (recent_edits * (as_of - 300 - lo))::DOUBLE / (history_edits * 300)::DOUBLE END AS velocity_ratio
  FROM agg WHERE recent_edits >= 1)
SELECT * FROM vel
