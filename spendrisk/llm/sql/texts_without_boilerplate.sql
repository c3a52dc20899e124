-- Each document without the lines that ten or more sources show.
WITH lines AS (
    SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM documents)
), contents AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes
    FROM contents
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')
    END AS text,
    count(line) AS n_lines, count(*) FILTER (goes) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
