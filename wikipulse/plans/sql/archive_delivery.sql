SELECT title, wiki, "user", bot, type, namespace, "timestamp", server_name, year(timezone('UTC', arrived_at))::INTEGER AS year, month(timezone('UTC', arrived_at))::INTEGER AS month, day(timezone('UTC', arrived_at))::INTEGER AS day FROM (SELECT arrived_at, CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."title"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."title"') AS VARCHAR) END AS "title", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."wiki"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."wiki"') AS VARCHAR) END AS "wiki", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."user"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."user"') AS VARCHAR) END AS "user", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."bot"') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."bot"') AS BOOLEAN) END AS "bot", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."type"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."type"') AS VARCHAR) END AS "type", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."namespace"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."namespace"') AS INTEGER) END AS "namespace", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."timestamp"') AS BIGINT) END AS "timestamp", CASE WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$."server_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(t) THEN t END, '$."server_name"') AS VARCHAR) END AS "server_name" FROM (SELECT seq_no, shard_id, partition_key, arrived_at, decode(data) AS t FROM edit_records) WHERE (json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT'))
