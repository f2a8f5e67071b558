"""Data quality audits, profiling and reconciliation for the warehouse layers."""
