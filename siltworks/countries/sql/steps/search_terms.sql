SELECT request_id, kind, lower(trim(term, ' ')) AS term
FROM lookup_requests
WHERE trim(term, ' ') <> ''
