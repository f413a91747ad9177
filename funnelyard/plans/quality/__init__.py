"""Data quality: key validation, quarantine, column profiling and business rule audits."""
