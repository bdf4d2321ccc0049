-- Outcome of every response; the first matching rule wins.
SELECT request_id, status,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN contains(body, 'Your api key is not valid') THEN 'invalid_key'
            WHEN contains(body, 'Your account does not give access') THEN 'no_access'
            WHEN contains(body, 'Missing user id') THEN 'missing_user_id'
            WHEN contains(body, 'Missing api key') THEN 'missing_api_key'
            ELSE 'ok' END AS outcome
FROM api_responses
