"""Shared column expressions and helper functions."""
