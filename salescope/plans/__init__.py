"""Jobs over an input folder: each takes ``(spark, root)`` and returns a DataFrame."""
