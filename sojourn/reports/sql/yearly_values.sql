SELECT destination, definition, market, year,
       coalesce(sum(value) FILTER (month = 99), sum(value))::BIGINT AS value,
       max(month) = 13 AS estimated
FROM stored_facts
WHERE month IN (13, 99)
GROUP BY ALL
