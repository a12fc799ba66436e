"""Column-to-column functions built entirely from native Spark expressions, with no Python UDFs."""
