"""Campaign performance and the reports built on it."""
