"""End-to-end jobs. Each takes DataFrames as input and publishes its tables to a `Store` in a single commit."""
