SELECT wiki, count(*)::BIGINT AS total_edits, count(*) FILTER (WHERE bot)::BIGINT AS bot_edits, (count(*) FILTER (WHERE bot))::DOUBLE / count(*) AS bot_share FROM edit_archive GROUP BY wiki
