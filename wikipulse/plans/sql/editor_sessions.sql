WITH e AS (SELECT "user", "timestamp" AS ts FROM edit_archive WHERE "user" <> '' AND "timestamp" > 0),
o AS (SELECT "user", ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) > 1800 THEN 1
                              WHEN lag(ts) OVER (PARTITION BY "user" ORDER BY ts) IS NULL THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT "user", ts, sum(new_session) OVER (PARTITION BY "user" ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o)
SELECT "user", make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*)::BIGINT AS edits, (max(ts) - min(ts))::BIGINT AS duration_seconds
FROM s GROUP BY "user", session
