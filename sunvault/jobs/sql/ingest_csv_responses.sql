-- Data lines of parsable CSV bodies among the usable responses, fields located by header name.
WITH ok AS (
    SELECT request_id, body FROM api_responses
    WHERE status = 200 AND body IS NOT NULL
      AND NOT contains(body, 'Your api key is not valid')
      AND NOT contains(body, 'Your account does not give access')
      AND NOT contains(body, 'Missing user id')
      AND NOT contains(body, 'Missing api key')
),
b AS (
    SELECT request_id,
           list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')), lambda l: l <> '') AS lines
    FROM ok
),
h AS (
    SELECT request_id, lines, string_split(lines[1], ',') AS header
    FROM b WHERE len(lines) >= 1
),
good AS (
    SELECT * FROM h
    WHERE list_contains(header, 'ss_id') AND list_contains(header, 'date') AND list_contains(header, 'generation_wh')
      AND NOT coalesce(list_bool_or(list_transform(lines[2:], lambda l: len(string_split(l, ',')) <> len(header))), false)
),
lines AS (
    SELECT request_id, header, i AS line_number, string_split(lines[i + 1], ',') AS f
    FROM good, generate_series(1, len(lines) - 1) g(i)
)
SELECT request_id, CAST(line_number AS INTEGER) AS line_number,
       TRY_CAST(nullif(f[list_position(header, 'ss_id')], '') AS BIGINT) AS ss_id,
       nullif(f[list_position(header, 'date')], '') AS date,
       TRY_CAST(nullif(f[list_position(header, 'generation_wh')], '') AS DOUBLE) AS generation_wh
FROM lines
