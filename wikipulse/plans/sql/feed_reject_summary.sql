SELECT conn_id, count(*)::BIGINT AS lines, count(p)::BIGINT AS data_lines,
  count(*) FILTER (WHERE p IS NOT NULL AND (json_valid(p) AND json_type(CASE WHEN json_valid(p) THEN p END) = 'OBJECT'))::BIGINT AS accepted,
  (count(p) - count(*) FILTER (WHERE p IS NOT NULL AND (json_valid(p) AND json_type(CASE WHEN json_valid(p) THEN p END) = 'OBJECT')))::BIGINT AS rejected,
  min(received_at) AS first_line_at, max(received_at) AS last_line_at
FROM (SELECT conn_id, received_at, CASE WHEN starts_with(value, 'data:') THEN regexp_replace(substr(value, 6), '^\s+|\s+$', '', 'g') END AS p FROM feed_lines)
GROUP BY conn_id
