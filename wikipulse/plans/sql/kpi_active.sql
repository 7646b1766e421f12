SELECT least(count(*), 15)::BIGINT AS active_wikis FROM (SELECT wiki, sum(edit_count)::BIGINT AS edit_count FROM (SELECT DISTINCT * FROM speed_snapshots WHERE epoch = (SELECT coalesce(max(epoch), 0) FROM speed_snapshots)) GROUP BY wiki)
