SELECT make_timestamp(("timestamp" // 3600 * 3600 * 1000000)::BIGINT) AS hour_start, wiki, count(*)::BIGINT AS total_edits FROM edit_archive WHERE "timestamp" > 0 GROUP BY 1, 2
