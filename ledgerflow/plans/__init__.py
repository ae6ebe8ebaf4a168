"""Jobs over a table folder: each takes (spark, root) and returns a DataFrame."""
