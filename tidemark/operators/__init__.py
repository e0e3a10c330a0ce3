"""Table operators: domain-agnostic DataFrame transformations."""
