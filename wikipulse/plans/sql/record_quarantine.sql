SELECT seq_no, shard_id, arrived_at, t AS payload FROM (SELECT seq_no, shard_id, partition_key, arrived_at, decode(data) AS t FROM edit_records) WHERE NOT coalesce((json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT'), false)
