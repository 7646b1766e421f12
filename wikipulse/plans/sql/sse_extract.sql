SELECT * FROM (SELECT line_id, regexp_replace(substr(value, 6), '^\s+|\s+$', '', 'g') AS payload FROM feed_lines WHERE starts_with(value, 'data:'))
