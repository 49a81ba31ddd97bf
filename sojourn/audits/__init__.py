"""Data quality checks that diagnose rows dropped during loads and errors in stored tables."""
