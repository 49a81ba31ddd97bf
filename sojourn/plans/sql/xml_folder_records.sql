SELECT destination_code, market_code, year, definition, children[1].value AS first_value,
       len(children) AS value_count,
       len(list_filter(children, lambda child: child.month IS NOT NULL)) AS month_count
FROM ${parsed_records}
WHERE selector = 'N:A'
