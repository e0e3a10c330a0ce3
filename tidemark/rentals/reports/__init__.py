"""Business reports on the cleaned rental tables."""
