"""Read-only audits that measure data quality issues."""
