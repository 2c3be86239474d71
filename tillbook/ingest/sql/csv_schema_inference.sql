-- The kinds of value in each feed column and the type that holds them all.
WITH files AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines FROM feed_files
), numbered AS (
    SELECT file_id, feed, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM numbered
), cells AS (
    SELECT d.feed, unnest(h.f) AS column_name, unnest(d.f) AS cell
    FROM split h JOIN split d USING (file_id)
    WHERE h.line_no = 1 AND d.line_no > 1 AND d.line <> '' AND len(h.f) = len(d.f)
), classed AS (
    SELECT *,
        CASE
            WHEN cell = '' THEN 'empty'
            WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'double'
            WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(cell AS DATE)) > 0 THEN 'date'
            ELSE 'text'
        END AS kind
    FROM cells
)
SELECT feed, column_name,
    CASE
        WHEN bool_and(kind = 'empty') THEN 'string'
        WHEN bool_and(kind IN ('empty', 'int')) THEN 'int'
        WHEN bool_and(kind IN ('empty', 'int', 'bigint')) THEN 'bigint'
        WHEN bool_and(kind IN ('empty', 'int', 'bigint', 'double')) THEN 'double'
        WHEN bool_and(kind IN ('empty', 'date')) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind IN ('int', 'bigint')) AS n_integer,
    count(*) FILTER (kind = 'double') AS n_number, count(*) FILTER (kind = 'date') AS n_date,
    count(*) FILTER (kind = 'text') AS n_text
FROM classed
GROUP BY feed, column_name
