"""Build flat tables, daily reports and analytics from a nested app event log with Spark."""
