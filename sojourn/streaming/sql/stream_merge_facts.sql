WITH accepted AS (
    SELECT * EXCLUDE (batch_id) REPLACE (
        first_value(value) OVER (figure ORDER BY batch_id DESC, value DESC) AS value)
    FROM staged_facts
    WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL
    WINDOW figure AS (PARTITION BY destination, definition, market, year, month)
    QUALIFY 1 = row_number() OVER (
        figure ORDER BY batch_id, staged_facts.value, date, city_category, season NULLS FIRST,
            country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
)
SELECT * EXCLUDE (action) FROM ${merged_facts}
