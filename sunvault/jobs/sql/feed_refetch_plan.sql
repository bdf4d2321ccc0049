-- Requests whose every response failed, was empty or can't be parsed.
WITH r AS (
    SELECT period_mins, start_at, end_at, body,
           CASE WHEN status <> 200 THEN 'http_error'
                WHEN contains(body, 'Your api key is not valid') THEN 'invalid_key'
                WHEN contains(body, 'Your account does not give access') THEN 'no_access'
                WHEN contains(body, 'Missing user id') THEN 'missing_user_id'
                WHEN contains(body, 'Missing api key') THEN 'missing_api_key'
                ELSE 'ok' END AS outcome,
           list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')), lambda l: l <> '') AS lines
    FROM api_responses WHERE period_mins IN (5, 30)
),
o AS (
    SELECT period_mins, start_at, end_at,
           CASE WHEN outcome <> 'ok' THEN outcome
                WHEN len(lines) >= 1
                     AND list_has_all(string_split(lines[1], ','), ['ss_id', 'date', 'generation_wh'])
                     AND len(list_filter(lines, lambda l: len(string_split(l, ',')) <> len(string_split(lines[1], ',')))) = 0
                THEN 'ok' ELSE 'unparsable' END AS outcome
    FROM r
)
SELECT period_mins, start_at, end_at,
       'rawdata/api/v4/reading_integrated' || CASE period_mins WHEN 5 THEN '_5mins' ELSE '' END AS endpoint,
       count(*) AS tries, list_sort(list(DISTINCT outcome)) AS outcomes
FROM o GROUP BY period_mins, start_at, end_at HAVING count(*) FILTER (outcome = 'ok') = 0
