"""Reports on the edit log and the snapshot archive. Each takes DataFrames and returns a DataFrame."""
