SELECT 'wiki' AS view, wiki, NULL::VARCHAR AS type, NULL::BOOLEAN AS bot, count(*)::BIGINT AS total_edits FROM edit_archive GROUP BY wiki
UNION ALL SELECT 'type', NULL, type, NULL, count(*)::BIGINT FROM edit_archive GROUP BY type
UNION ALL SELECT 'bot', NULL, NULL, bot, count(*)::BIGINT FROM edit_archive GROUP BY bot
UNION ALL SELECT 'wiki_type', wiki, type, NULL, count(*)::BIGINT FROM edit_archive GROUP BY wiki, type
