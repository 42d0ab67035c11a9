"""Data quality checks for the catalog, event parameters, event log and reports."""
