-- Each figure's greatest text in each usable response that has it.
SELECT destination_code, definition, market_code, year, month, max(value) AS value,
       payload_id, fetched_at
FROM ${parsed_observations}
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
