"""Column functions for casting, masking, date arithmetic and derived values."""
