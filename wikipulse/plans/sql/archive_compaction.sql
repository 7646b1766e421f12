SELECT CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."title"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."title"') AS VARCHAR) END AS "title", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."wiki"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."wiki"') AS VARCHAR) END AS "wiki", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."user"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."user"') AS VARCHAR) END AS "user", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."bot"') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."bot"') AS BOOLEAN) END AS "bot", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."type"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."type"') AS VARCHAR) END AS "type", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."namespace"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."namespace"') AS INTEGER) END AS "namespace", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."timestamp"') AS BIGINT) END AS "timestamp", CASE WHEN json_type(CASE WHEN json_valid(o) THEN o END, '$."server_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(o) THEN o END, '$."server_name"') AS VARCHAR) END AS "server_name", year, month, day FROM (SELECT unnest(regexp_extract_all(body, '\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*\}')) AS o, year, month, day FROM archive_blobs)
