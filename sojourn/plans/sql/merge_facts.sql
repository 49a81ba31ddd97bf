WITH allowed AS (
    SELECT * FROM staged_facts
    WHERE destination IS NOT NULL AND definition IS NOT NULL AND market IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_id, destination, definition, market, year, month) = 1
),
accepted AS (
    SELECT * EXCLUDE (batch_id) REPLACE (arg_max(value, batch_id) OVER figure AS value)
    FROM allowed
    WINDOW figure AS (PARTITION BY destination, definition, market, year, month)
    QUALIFY batch_id = min(batch_id) OVER figure
)
SELECT * EXCLUDE (action) FROM ${merged_facts}
