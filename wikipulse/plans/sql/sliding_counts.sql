SELECT make_timestamp(((b - 60 * i) * 1000000)::BIGINT) AS window_start, make_timestamp(((b - 60 * i + 300) * 1000000)::BIGINT) AS window_end, wiki, count(*)::BIGINT AS edit_count
FROM (SELECT wiki, "timestamp" // 60 * 60 AS b, unnest(range(5)) AS i FROM edit_archive WHERE "timestamp" IS NOT NULL)
GROUP BY 1, 2, 3
