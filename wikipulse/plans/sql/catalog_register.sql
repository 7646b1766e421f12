SELECT 'domain_counts' AS table_name, count(DISTINCT coalesce('x' || wiki, '')) AS stored_rows, count(*) AS total FROM edit_archive
UNION ALL SELECT 'type_counts', count(DISTINCT coalesce('x' || type, '')), count(*) FROM edit_archive
UNION ALL SELECT 'bot_counts', count(DISTINCT coalesce(bot::VARCHAR, '')), count(*) FROM edit_archive
UNION ALL SELECT 'speed_counts', count(*), coalesce(sum(edit_count), 0)::BIGINT FROM (SELECT DISTINCT * FROM speed_snapshots)
