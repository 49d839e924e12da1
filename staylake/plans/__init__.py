"""Named jobs: each takes (spark, table_dir) and returns its result DataFrame."""
