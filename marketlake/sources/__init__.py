"""Readers and writers: stored tables, landed payloads and the day-partitioned bar store."""
