WITH cut AS (SELECT min(arrived_at)::DATE AS first FROM edit_records),
records AS (SELECT decode(data)::VARCHAR AS j FROM edit_records),
objects AS (SELECT CASE WHEN json_valid(j) THEN j::JSON END AS j FROM records),
sides AS (
    SELECT wiki, 1 AS a, 0 AS s FROM edit_archive, cut WHERE cut.first IS NULL OR make_date(year, month, day) < cut.first
    UNION ALL SELECT CASE WHEN json_type(j, '$.wiki') = 'VARCHAR' THEN j ->> '$.wiki' END, 0, 1 FROM objects WHERE json_type(j) = 'OBJECT')
SELECT wiki, sum(a)::BIGINT AS archived_edits, sum(s)::BIGINT AS streamed_edits, count(*) AS total_edits FROM sides GROUP BY wiki
