"""Named jobs. Each takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns the job's result as a DataFrame."""
