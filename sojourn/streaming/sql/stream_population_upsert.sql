WITH latest AS (
    SELECT destination, records.year, date, population
    FROM ${population_records} AS records
    JOIN ${population_scopes} USING (destination_code, scope)
    JOIN payloads USING (payload_id)
    WHERE reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY destination, records.year ORDER BY fetched_at DESC, payload_id DESC, population DESC)
),
offered AS (
    SELECT destination, year, date,
           unnest(['Bed nights - preferred definition', 'Arrivals - preferred definition']) AS definition,
           population
    FROM latest
)
SELECT * FROM ${merged_population}
