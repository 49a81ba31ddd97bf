-- The stored facts after merging `accepted`, with what happened to each row.
SELECT stored_facts.* REPLACE (coalesce(accepted.value, stored_facts.value) AS value),
       CASE WHEN accepted.value IS NOT NULL THEN 'updated' END AS action
FROM stored_facts LEFT JOIN accepted USING (destination, definition, market, year, month)
UNION ALL
SELECT *, 'inserted'
FROM accepted ANTI JOIN stored_facts USING (destination, definition, market, year, month)
