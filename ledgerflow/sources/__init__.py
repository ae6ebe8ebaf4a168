"""Readers: tables with declared schemas, landed sheet rows and landed files."""
