SELECT * FROM ${figure_sightings}
QUALIFY 1 = row_number() OVER (
    PARTITION BY destination_code, definition, market_code, year, month
    ORDER BY fetched_at DESC, payload_id DESC)
