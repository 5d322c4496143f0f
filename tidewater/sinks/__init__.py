"""Sinks: hourly text and columnar folders, JDBC tables, the message log, user writers."""
