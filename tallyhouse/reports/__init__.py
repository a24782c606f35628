"""Audits and analyses. Each takes DataFrames and returns one; ``queries`` runs them by name."""
