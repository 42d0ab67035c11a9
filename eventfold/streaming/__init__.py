"""Streaming jobs. Each returns a writer, to which the caller adds a checkpoint and a trigger.

Events arrive days late and device clocks can be off by a year, so no job sets a watermark or drops
late data. Unbounded state is therefore kept in partitioned tables. Each micro-batch reads only the
partitions it can affect and updates each table exactly once.
"""
