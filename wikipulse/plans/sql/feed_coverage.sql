WITH lines AS (SELECT trim(value[4:], E' \t\r\n') AS j, received_at FROM feed_lines WHERE value LIKE 'id:%'),
arrays AS (SELECT j::JSON AS j, received_at FROM lines WHERE json_valid(j) AND j LIKE '[%'),
items AS (SELECT unnest(json_extract(j, '$[*]')) AS i, received_at FROM arrays),
positions AS (SELECT i ->> '$.topic' AS topic, (i ->> '$.partition')::BIGINT AS part, (i ->> '$.offset')::BIGINT AS o, received_at FROM items
    WHERE json_type(i, '$.topic') = 'VARCHAR' AND json_type(i, '$.partition') IN ('BIGINT', 'UBIGINT') AND json_type(i, '$.offset') = 'UBIGINT'),
offsets AS (SELECT topic, part, o, count(*) AS n, min(received_at) AS a, max(received_at) AS b FROM positions GROUP BY ALL),
runs AS (SELECT *, o - row_number() OVER (PARTITION BY topic, part ORDER BY o) AS run FROM offsets),
stretches AS (SELECT topic, part, min(o) AS lo, max(o) AS hi, sum(n)::BIGINT AS n, min(a) AS a, max(b) AS b FROM runs GROUP BY topic, part, run)
SELECT topic, part, lo, hi, n, n - (hi - lo + 1), lo - lag(hi) OVER (PARTITION BY topic, part ORDER BY lo) - 1, a, b FROM stretches
