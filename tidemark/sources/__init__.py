"""Data sources and storage: zones, stored tables, views, the audit log, JSON Lines and scratch space."""
