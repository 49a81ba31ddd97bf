WITH raw_observations AS (
    SELECT * FROM ${listed_observations}
    SEMI JOIN correction_requests AS wish
        ON wish.destination_code = requested_code AND wish.year = requested_year
),
accepted AS ${unrepeated_facts}
SELECT * FROM ${merged_facts} WHERE action IS NOT NULL
