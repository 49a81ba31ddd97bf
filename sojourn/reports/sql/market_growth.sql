SELECT market, definition[1] AS indicator, year, month, count(DISTINCT destination) AS destinations,
       sum(value)::BIGINT AS value, sum(year_ago)::BIGINT AS previous_value,
       count(*) FILTER (value > year_ago) AS rising,
       CASE WHEN sum(year_ago) > 0 THEN sum(value) / sum(year_ago) - 1 END AS growth
FROM ${paired_figures}
WHERE year_ago IS NOT NULL
GROUP BY ALL
