"""Readers and writers: log tables, plain-text logs, log archives and CSV."""
