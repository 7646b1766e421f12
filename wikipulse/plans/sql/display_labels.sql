WITH latest AS (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots))
SELECT timezone('UTC', window_start) AS window_start, wiki, edit_count,
       format('{:,}', edit_count) AS count_label, 'live' AS layer,
       strftime(timezone('Europe/Dublin', window_end), '%d %b %Y %H:%M') AS end_label
FROM latest
