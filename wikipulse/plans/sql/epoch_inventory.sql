WITH d AS (SELECT epoch, window_start, window_end, wiki, edit_count, count(*) AS m FROM speed_snapshots GROUP BY ALL),
e AS (SELECT epoch, sum(m)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
      (count(DISTINCT wiki) + max(CASE WHEN wiki IS NULL THEN 1 ELSE 0 END))::BIGINT AS wikis FROM d GROUP BY epoch)
SELECT epoch, rows, distinct_rows, rows > distinct_rows AS retried, lag(epoch) OVER (ORDER BY epoch) AS prev_epoch,
       epoch - lag(epoch) OVER (ORDER BY epoch) AS gap, wikis FROM e
