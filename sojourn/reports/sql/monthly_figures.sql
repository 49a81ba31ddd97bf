SELECT destination, definition, market, year, month, sum(value)::BIGINT AS value
FROM stored_facts
WHERE month BETWEEN 1 AND 12
GROUP BY ALL
