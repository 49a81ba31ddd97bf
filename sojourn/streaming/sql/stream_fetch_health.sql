SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, definition,
       count(*) AS responses, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'token_error') AS token_errors,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (len(records) = 0) AS without_records,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM ${screened_payloads}
GROUP BY ALL
