SELECT code AS destination_code, destination, max(definition) AS definition,
       CASE WHEN max(definition) LIKE '%S' THEN 'POPS' ELSE 'POP' END AS scope
FROM stored_facts JOIN ${destination_dim} ON label = destination AND preferred
WHERE definition LIKE 'N%'
GROUP BY code, destination
