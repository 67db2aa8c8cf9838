"""Persistent tables, scratch tables and plain files on shared storage."""
