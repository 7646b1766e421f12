SELECT 'title' AS field, count(*) FILTER (WHERE "title" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "title" = '')::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'wiki' AS field, count(*) FILTER (WHERE "wiki" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "wiki" = '')::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'user' AS field, count(*) FILTER (WHERE "user" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "user" = '')::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'bot' AS field, count(*) FILTER (WHERE "bot" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "bot" = false)::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'type' AS field, count(*) FILTER (WHERE "type" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "type" = '')::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'namespace' AS field, count(*) FILTER (WHERE "namespace" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "namespace" = -1)::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'timestamp' AS field, count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "timestamp" = 0)::BIGINT AS default_rows FROM edit_archive
UNION ALL
SELECT 'server_name' AS field, count(*) FILTER (WHERE "server_name" IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE "server_name" = '')::BIGINT AS default_rows FROM edit_archive
