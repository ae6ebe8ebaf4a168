"""Relational operators of the close: the cascade, reports and generic joins."""
