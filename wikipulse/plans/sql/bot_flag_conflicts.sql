SELECT "user", count(*) FILTER (WHERE bot)::BIGINT AS true_rows, count(*) FILTER (WHERE NOT bot)::BIGINT AS false_rows, count(*) FILTER (WHERE bot IS NULL)::BIGINT AS null_rows FROM edit_archive WHERE "user" <> '' GROUP BY "user" HAVING count(*) FILTER (WHERE bot) > 0 AND count(*) FILTER (WHERE NOT bot) > 0
