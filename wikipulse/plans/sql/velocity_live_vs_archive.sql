WITH r AS (SELECT wiki, title, "timestamp" FROM (SELECT arrived_at, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN wiki END AS wiki, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN title END AS title, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN "timestamp" END AS "timestamp" FROM (SELECT t, arrived_at, CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."title"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."title"') AS VARCHAR) END AS "title", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."wiki"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."wiki"') AS VARCHAR) END AS "wiki", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."user"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."user"') AS VARCHAR) END AS "user", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."bot"') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."bot"') AS BOOLEAN) END AS "bot", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."type"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."type"') AS VARCHAR) END AS "type", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."namespace"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."namespace"') AS INTEGER) END AS "namespace", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') AS BIGINT) END AS "timestamp", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."server_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."server_name"') AS VARCHAR) END AS "server_name" FROM (SELECT seq_no, shard_id, partition_key, arrived_at, decode(data) AS t FROM edit_records))) WHERE "timestamp" > 0),
b AS (SELECT ((max("timestamp") // 60) + 1) * 60 AS as_of FROM r),
l AS (SELECT min("timestamp") // 60 * 60 AS lo FROM edit_archive WHERE "timestamp" > 0),
rec AS (SELECT wiki, title, count(*)::BIGINT AS recent_edits FROM r, b WHERE "timestamp" >= as_of - 300 AND "timestamp" < as_of GROUP BY wiki, title),
hist AS (SELECT wiki, title, count(*)::BIGINT AS history_edits FROM edit_archive, b, l
         WHERE "timestamp" > 0 AND "timestamp" >= lo AND "timestamp" < as_of - 300 GROUP BY wiki, title)
SELECT rec.wiki, rec.title, recent_edits, coalesce(history_edits, 0)::BIGINT AS history_edits,
       CASE WHEN coalesce(history_edits, 0) > 0 AND as_of - 300 > lo
            THEN (recent_edits * (as_of - 300 - lo))::DOUBLE / (history_edits * 300)::DOUBLE END AS velocity_ratio
FROM rec LEFT JOIN hist ON rec.wiki IS NOT DISTINCT FROM hist.wiki AND rec.title IS NOT DISTINCT FROM hist.title, b, l
