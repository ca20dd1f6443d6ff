"""Named analysis jobs. Each job takes (spark, folder) — the folder holding the
input tables as ``<name>.parquet`` — and returns a DataFrame."""
