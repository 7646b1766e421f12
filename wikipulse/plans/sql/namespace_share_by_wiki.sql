SELECT wiki,
       count(*) FILTER (WHERE namespace = 0)::BIGINT AS articles,
       count(*) FILTER (WHERE namespace >= 0 AND namespace % 2 = 1)::BIGINT AS talk,
       count(*) FILTER (WHERE namespace = 2)::BIGINT AS user_pages,
       count(*) FILTER (WHERE namespace > 0 AND namespace % 2 = 0 AND namespace <> 2)::BIGINT AS other,
       count(*) FILTER (WHERE namespace IS NULL OR namespace < 0)::BIGINT AS unknown,
       count(*)::BIGINT AS total_edits,
       (count(*) FILTER (WHERE namespace = 0))::DOUBLE / count(*) AS article_share
FROM edit_archive GROUP BY wiki
