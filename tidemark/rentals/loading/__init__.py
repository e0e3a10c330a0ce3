"""Load jobs for the rental tables: single-table loads, full pipeline runs, merges and repairs."""
