SELECT destination_code, definition, market_code, year, month, value, CASE
    WHEN year_number IS NULL THEN 'bad_year'
    WHEN month_number IS NULL THEN 'bad_month'
    WHEN definition IS NULL THEN 'no_definition'
    WHEN destination IS NULL THEN 'unknown_destination'
    WHEN market IS NULL THEN 'unknown_market'
    WHEN value IS NULL OR figure IS NOT NULL THEN NULL
    WHEN month_number = 13 THEN 'bad_annual'
    WHEN number <= 0 THEN 'not_positive'
    ELSE 'bad_monthly' END AS reason
FROM ${checked_observations}
WHERE reason IS NOT NULL
