SELECT destination, definition, market, year, month, value, date FROM ${keyed_observations}
