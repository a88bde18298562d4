WITH lines AS (
    SELECT doc_id, source, unnest(split) AS raw, generate_subscripts(split, 1) AS number
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
),
trimmed AS (SELECT *, trim(raw, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line FROM lines),
boilerplate AS (
    SELECT line, true AS goes FROM trimmed WHERE line != '' GROUP BY line HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT doc_id, string_agg(raw, chr(10) ORDER BY number) FILTER (goes IS NULL) AS rest,
           count(goes) AS n_removed_lines
    FROM trimmed LEFT JOIN boilerplate USING (line)
    GROUP BY doc_id
)
SELECT doc_id, if(n_removed_lines = 0, text, coalesce(rest, '')) AS text, n_removed_lines
FROM documents JOIN cleaned USING (doc_id)
