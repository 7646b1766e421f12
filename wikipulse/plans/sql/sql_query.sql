SELECT live.wiki, busiest_window, archived.total_edits
FROM (SELECT wiki, max(edit_count)::BIGINT AS busiest_window FROM speed_snapshots
      WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots) GROUP BY wiki HAVING max(edit_count) >= 3) live
LEFT JOIN (SELECT wiki, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki) archived
ON live.wiki IS NOT DISTINCT FROM archived.wiki
