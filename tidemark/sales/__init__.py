"""A small second domain defined entirely by a spec file. Use it as a template for new domains."""
