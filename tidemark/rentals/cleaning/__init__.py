"""Previews of how each cleaning step transforms the raw values."""
