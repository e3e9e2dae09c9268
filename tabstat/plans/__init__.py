"""Domain jobs: each takes ``(spark, root)`` where ``root`` is a folder of
tables, and returns a DataFrame."""
