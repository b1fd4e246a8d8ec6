"""Composed jobs.  Each public job takes ``(spark, data_dir)``, where
``data_dir`` holds the raw tables as ``<name>.parquet``, and returns a lazy
DataFrame; ``write_*`` jobs also take an output path."""
