WITH r AS (SELECT epoch(arrived_at)::BIGINT // 60 * 60 AS chunk, wiki, "timestamp" FROM (SELECT arrived_at, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN wiki END AS wiki, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN title END AS title, CASE WHEN (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT') THEN "timestamp" END AS "timestamp" FROM (SELECT t, arrived_at, CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."title"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."title"') AS VARCHAR) END AS "title", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."wiki"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."wiki"') AS VARCHAR) END AS "wiki", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."user"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."user"') AS VARCHAR) END AS "user", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."bot"') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."bot"') AS BOOLEAN) END AS "bot", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."type"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."type"') AS VARCHAR) END AS "type", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."namespace"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."namespace"') AS INTEGER) END AS "namespace", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') AS BIGINT) END AS "timestamp", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."server_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."server_name"') AS VARCHAR) END AS "server_name" FROM (SELECT seq_no, shard_id, partition_key, arrived_at, decode(data) AS t FROM edit_records)))),
marks AS (SELECT chunk, max(max("timestamp")) OVER (ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS wm FROM r GROUP BY chunk),
inc AS (SELECT r.chunk, "timestamp" // 60 * 60 - 60 * i AS start, wiki, count(*) AS n
        FROM (SELECT *, unnest(range(5)) AS i FROM r WHERE "timestamp" IS NOT NULL) r JOIN marks USING (chunk)
        WHERE wm IS NULL OR "timestamp" // 60 * 60 - 60 * i + 300 > wm GROUP BY ALL)
SELECT make_timestamp((chunk * 1000000)::BIGINT) AS chunk_minute, make_timestamp((start * 1000000)::BIGINT) AS window_start, make_timestamp(((start + 300) * 1000000)::BIGINT) AS window_end, wiki, (sum(n) OVER (PARTITION BY start, wiki ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS edit_count FROM inc
