"""Column expressions for type casting, month bitmasks, geometry and XML parsing."""
