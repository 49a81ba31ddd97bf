-- SQL has no XML parser, so a body counts as well-formed here if its usual envelope is closed.
WITH screened AS (
    SELECT *, CASE
        WHEN contains(body, 'Token invalid') OR contains(body, 'Token missing') THEN 'token_error'
        WHEN body LIKE '<response>%</response>' THEN 'ok'
        ELSE 'malformed' END AS status
    FROM payloads
)
SELECT *,
       CASE WHEN status = 'ok' THEN regexp_extract_all(body, '(?s)<data>.*?</data>') END AS records,
       status = 'ok' AND 1 = row_number() OVER (
           PARTITION BY destination_code, definition, year, page, status
           ORDER BY fetched_at DESC, payload_id DESC) AS is_current
FROM screened
