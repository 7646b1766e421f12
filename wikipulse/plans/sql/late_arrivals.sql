SELECT year, month, day, count(*)::BIGINT AS total_edits,
  count(*) FILTER (WHERE "timestamp" > 0 AND make_timestamp("timestamp" * 1000000)::DATE < make_date(year, month, day))::BIGINT AS late_edits,
  count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" <= 0)::BIGINT AS untimed_edits,
  max(CASE WHEN "timestamp" > 0 AND make_timestamp("timestamp" * 1000000)::DATE < make_date(year, month, day)
      THEN date_diff('day', make_timestamp("timestamp" * 1000000)::DATE, make_date(year, month, day)) END)::INTEGER AS max_late_days
FROM edit_archive GROUP BY year, month, day
