"""Readers: the audit log, the second feed, sharing replies and profiles, console commands."""
