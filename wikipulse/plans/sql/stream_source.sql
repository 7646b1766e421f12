SELECT seq_no, shard_id, partition_key, arrived_at, decode(data) AS payload FROM edit_records
