"""Readers: gauge tables, landed text lines, the message log, generated records."""
