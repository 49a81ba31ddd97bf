SELECT destination, definition, market, year,
       sum(value) FILTER (month = 1)::BIGINT AS m01, sum(value) FILTER (month = 2)::BIGINT AS m02,
       sum(value) FILTER (month = 3)::BIGINT AS m03, sum(value) FILTER (month = 4)::BIGINT AS m04,
       sum(value) FILTER (month = 5)::BIGINT AS m05, sum(value) FILTER (month = 6)::BIGINT AS m06,
       sum(value) FILTER (month = 7)::BIGINT AS m07, sum(value) FILTER (month = 8)::BIGINT AS m08,
       sum(value) FILTER (month = 9)::BIGINT AS m09, sum(value) FILTER (month = 10)::BIGINT AS m10,
       sum(value) FILTER (month = 11)::BIGINT AS m11, sum(value) FILTER (month = 12)::BIGINT AS m12,
       sum(value) FILTER (month = 13)::BIGINT AS annual,
       sum(value) FILTER (month = 99)::BIGINT AS full_year
FROM stored_facts
GROUP BY ALL
