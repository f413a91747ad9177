"""Pricing rules and settlement of paid checkouts into transactions."""
