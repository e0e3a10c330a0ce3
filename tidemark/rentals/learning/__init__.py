"""Predictive models and data quality rules learned from the rental tables."""
