"""Readers for the event log, its JSON export, the parameter catalog and the configuration."""
