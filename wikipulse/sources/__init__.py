"""Readers and writers at the edges of the system: feed, records, archive, views, snapshots."""
