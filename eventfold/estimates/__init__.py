"""Approximate aggregations that shuffle only bounded-size sketches."""
