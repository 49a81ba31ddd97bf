SELECT * EXCLUDE (body) FROM payloads
WHERE (definition = 'N:A' AND year BETWEEN 2023 AND 2025)
   OR (definition IN ('POP', 'POPS') AND year BETWEEN 2024 AND 2025)
