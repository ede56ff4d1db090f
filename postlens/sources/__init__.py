"""Readers and writers: tables, JSON lines, the message bus and shared folders."""
