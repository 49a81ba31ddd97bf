SELECT destination, definition, year, month,
       sum(value) FILTER (market = 'Total foreign and domestic')::BIGINT AS total,
       count(DISTINCT market) FILTER (market <> 'Total foreign and domestic') AS markets,
       sum(if(market <> 'Total foreign and domestic', value, 0))::BIGINT AS markets_sum,
       total - markets_sum AS unattributed,
       CASE WHEN total IS NULL THEN 'no_total' WHEN unattributed < 0 THEN 'exceeded' ELSE 'ok' END
           AS state
FROM stored_facts
GROUP BY destination, definition, year, month
