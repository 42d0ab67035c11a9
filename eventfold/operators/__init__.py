"""DataFrame operators for flattening, matching, backfilling, reporting, ordering and linking."""
