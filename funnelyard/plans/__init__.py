"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, `campaigns` and `customers` have one row per ID and typed date columns, as in
the tables written by the preparation job or the `valid_` tables of `sources.dataset.Dataset`. Fact tables
may contain unvalidated data. Each subpackage's `queries` module runs its analyses on a data directory.
"""
