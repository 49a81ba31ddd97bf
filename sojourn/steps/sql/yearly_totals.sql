SELECT destination, definition, market, year, sum(value)::BIGINT AS total
FROM ${valid_observations}
GROUP BY ALL
