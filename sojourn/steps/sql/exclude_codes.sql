SELECT 'destination' AS kind, code, label FROM ${destination_dim}
UNION ALL
SELECT 'market', code, label FROM ${market_dim}
