"""Approximate metrics from small mergeable summaries, for queries whose exact result needs a large shuffle."""
