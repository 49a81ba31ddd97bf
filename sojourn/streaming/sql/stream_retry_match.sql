WITH attempts AS (SELECT *, epoch_us(fetched_at) AS micros FROM ${screened_payloads})
SELECT failure.payload_id, failure.status, retry.payload_id AS retry_id,
       (retry.micros - failure.micros) // 1000000 AS wait_seconds
FROM attempts AS failure
LEFT JOIN (FROM attempts WHERE status = 'ok') AS retry
    ON retry.destination_code = failure.destination_code AND retry.definition = failure.definition
    AND retry.year = failure.year AND retry.page = failure.page
    AND retry.micros BETWEEN failure.micros AND failure.micros + 900000000
WHERE failure.status <> 'ok'
QUALIFY 1 = row_number() OVER (PARTITION BY failure.payload_id ORDER BY retry.micros, retry.payload_id)
