-- The records of every usable response, beside its request.
WITH records AS (
    SELECT payload_id, fetched_at, is_current, destination_code AS requested_code,
           definition AS selector, year AS requested_year, unnest(records) AS record
    FROM ${screened_payloads}
)
SELECT * EXCLUDE (record),
       nullif(regexp_extract(record, '<destination>([^<]*)', 1), '') AS destination_code,
       nullif(regexp_extract(record, '<market>([^<]*)', 1), '') AS market_code,
       nullif(regexp_extract(record, '<year>([^<]*)', 1), '') AS year,
       nullif(regexp_extract(record, '<content>([^<]*)', 1), '') AS definition,
       record LIKE '%<destination%' AND record LIKE '%<market%' AND record LIKE '%<year%'
           AND record LIKE '%<content%' AND record LIKE '%<value%' AS complete,
       list_transform(regexp_extract_all(record, '<value[^>]*/>|<value[^>]*>[^<]*'), lambda child: {
           month: nullif(regexp_extract(child, 'month="([^"]*)"', 1), ''),
           value: nullif(replace(replace(split_part(child, '>', 2), '&lt;', '<'), '&amp;', '&'), '')
       }) AS children
FROM records
