-- Stops and restarts leave no trace in the result.
SELECT * FROM ${full_refresh_run}
