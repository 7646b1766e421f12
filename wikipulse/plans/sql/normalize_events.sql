SELECT line_id, CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."title"') IS NULL THEN '' ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."title"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."title"') AS VARCHAR) END END AS "title", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."wiki"') IS NULL THEN '' ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."wiki"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."wiki"') AS VARCHAR) END END AS "wiki", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."user"') IS NULL THEN '' ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."user"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."user"') AS VARCHAR) END END AS "user", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."bot"') IS NULL THEN false ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."bot"') IN ('BOOLEAN') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."bot"') AS BOOLEAN) END END AS "bot", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."type"') IS NULL THEN '' ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."type"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."type"') AS VARCHAR) END END AS "type", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."namespace"') IS NULL THEN -1::INTEGER ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."namespace"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."namespace"') AS INTEGER) END END AS "namespace", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."timestamp"') IS NULL THEN 0::BIGINT ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."timestamp"') AS BIGINT) END END AS "timestamp", CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."server_name"') IS NULL THEN '' ELSE CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$."server_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$."server_name"') AS VARCHAR) END END AS "server_name" FROM (SELECT line_id, regexp_replace(substr(value, 6), '^\s+|\s+$', '', 'g') AS payload FROM feed_lines WHERE starts_with(value, 'data:')) WHERE (json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')
