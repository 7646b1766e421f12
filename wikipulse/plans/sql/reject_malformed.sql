SELECT line_id, payload FROM (SELECT line_id, regexp_replace(substr(value, 6), '^\s+|\s+$', '', 'g') AS payload FROM feed_lines WHERE starts_with(value, 'data:')) WHERE NOT coalesce((json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'), false)
