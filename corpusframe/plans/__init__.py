"""End-to-end jobs.  Each job takes ``(spark, tables_dir)`` plus options,
reads its input tables, and returns the result DataFrame."""
