"""Domain-agnostic storage utilities: folders, scratch tables and keyed tables."""
