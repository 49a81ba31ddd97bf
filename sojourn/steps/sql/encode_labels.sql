SELECT DISTINCT destination, code AS destination_code
FROM stored_facts LEFT JOIN ${destination_dim} ON label = destination AND preferred
