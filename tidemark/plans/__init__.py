"""Jobs that modify stored tables: loading, quality checks, merging, publishing and maintenance."""
