SELECT epoch, rank, window_start, window_end, wiki, edit_count FROM (SELECT *, (row_number() OVER (PARTITION BY epoch ORDER BY edit_count DESC, window_start ASC, wiki ASC NULLS LAST))::INTEGER AS rank FROM (SELECT DISTINCT * FROM (SELECT epoch, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, wiki, edit_count FROM speed_snapshots))) WHERE rank <= 15
