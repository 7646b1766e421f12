WITH k AS (SELECT shard_id, partition_key, count(*) AS n FROM edit_records GROUP BY ALL)
SELECT shard_id, sum(n)::BIGINT AS records, count(*)::BIGINT AS keys, arg_min(partition_key, (-n, partition_key)) AS top_key,
       max(n)::BIGINT AS top_key_records, sum(n)::DOUBLE / (SELECT count(*) FROM edit_records) AS share FROM k GROUP BY shard_id
