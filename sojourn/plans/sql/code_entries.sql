-- Entries of the code lists, for pages in the service's usual envelope.
WITH pages AS (
    SELECT list_id, kind,
           regexp_extract_all(body, '<\w+><code>[^<]+</code><label>[^<]+</label>') AS found
    FROM code_lists
    WHERE body LIKE '<response>%</response>'
),
entries AS (
    SELECT list_id, kind, unnest(found) AS entry, generate_subscripts(found, 1) AS place FROM pages
)
SELECT kind, list_id * 1000000 + place AS position,
       regexp_extract(entry, '<code>([^<]+)', 1) AS code,
       array_to_string(list_transform(
           regexp_extract_all(regexp_extract(entry, '<label>([^<]+)', 1), '&[^;]+;|[^&]+'),
           lambda part: CASE
               WHEN part LIKE '&#%' THEN chr(try_cast(part[3:-2] AS INTEGER))
               WHEN part = '&amp;' THEN '&'
               WHEN part = '&lt;' THEN '<'
               WHEN part = '&gt;' THEN '>'
               ELSE part END), '') AS label
FROM entries
WHERE kind = 'destination' OR entry LIKE '<data>%'
