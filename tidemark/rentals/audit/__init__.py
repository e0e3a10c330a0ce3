"""Load monitoring based on the audit log."""
