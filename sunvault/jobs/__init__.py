"""Jobs: each takes ``(spark, root)``, reads the raw tables under ``root`` and returns a DataFrame."""
