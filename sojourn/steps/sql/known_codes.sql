SELECT * FROM raw_observations
WHERE destination_code IN (SELECT code FROM ${destination_dim})
  AND market_code IN (SELECT code FROM ${market_dim})
