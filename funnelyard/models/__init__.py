"""Predictive models built on Spark ML. Each is trained on historical data, saved to a directory and scores new rows."""
