WITH old AS (
    SELECT destination, definition, market, year, month, count(*) AS n, sum(value)::BIGINT AS total
    FROM stored_facts
    GROUP BY ALL
),
different AS (
    SELECT destination, definition, market, year, month, count(*) AS n, sum(value)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM stored_facts)
    GROUP BY ALL
),
new AS (
    SELECT * FROM different
    WHERE month <> 99
    QUALIFY month <> 13 OR NOT bool_or(month BETWEEN 1 AND 12)
        OVER (PARTITION BY destination, definition, market, year)
    UNION ALL
    SELECT destination, definition, market, year, 99, 1, sum(total)::BIGINT
    FROM different
    WHERE month BETWEEN 1 AND 12
    GROUP BY destination, definition, market, year
    HAVING count(*) = 12
)
SELECT destination, definition, market, year, month, coalesce(old.n, 0) AS old_rows,
       old.total AS old_value, coalesce(new.n, 0) AS new_rows, new.total AS new_value
FROM old FULL JOIN new USING (destination, definition, market, year, month)
WHERE old.n IS DISTINCT FROM new.n OR old.total IS DISTINCT FROM new.total
