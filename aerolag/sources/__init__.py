"""Data sources and sinks: input tables, JSON Lines, daily partitions, keyed tables and topics."""
