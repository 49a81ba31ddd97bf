-- The figures of every usable observation response, current or not.
WITH periods AS (
    SELECT *, unnest(list_prepend({month: '13', value: children[1].value}, children)) AS child
    FROM ${parsed_records}
    WHERE selector = 'N:A' AND complete
)
SELECT payload_id, fetched_at, is_current, requested_code, requested_year,
       destination_code, definition, market_code, year, child.month AS month, child.value AS value
FROM periods
WHERE child.month IS NOT NULL
