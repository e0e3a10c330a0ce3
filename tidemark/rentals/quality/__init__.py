"""Data quality for the rental tables: check results, diagnostics and fast estimates."""
