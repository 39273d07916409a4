"""Data quality checks: constraint violations, anomaly audits and row reconciliation."""
