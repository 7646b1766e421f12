WITH t AS (SELECT wiki, "timestamp" // 3600 AS h FROM edit_archive WHERE "timestamp" > 0),
hourly AS (SELECT wiki, h, count(*) AS n FROM t GROUP BY wiki, h),
span AS (SELECT min(h) AS lo, max(h) AS hi FROM t),
hours AS (SELECT unnest(range(lo, hi + 1)) AS h FROM span),
slots AS (SELECT isodow(make_timestamp(h * 3600000000)) AS weekday, hour(make_timestamp(h * 3600000000)) AS hour_of_day,
                 count(*) AS slot_hours FROM hours GROUP BY 1, 2),
per_slot AS (SELECT wiki, isodow(make_timestamp(h * 3600000000)) AS weekday, hour(make_timestamp(h * 3600000000)) AS hour_of_day,
                    sum(n) AS total, sum(n::HUGEINT * n) AS sum_sq FROM hourly GROUP BY 1, 2, 3),
baseline AS (SELECT wiki, weekday::INTEGER AS weekday, hour_of_day::INTEGER AS hour_of_day, slot_hours::BIGINT AS slot_hours,
                    total::BIGINT AS total_edits, total::DOUBLE / slot_hours AS expected_edits_per_hour,
                    sqrt((slot_hours * sum_sq - total::HUGEINT * total)::DOUBLE / (slot_hours::DOUBLE * slot_hours)) AS stddev_edits_per_hour
             FROM per_slot JOIN slots USING (weekday, hour_of_day))
SELECT * FROM baseline
