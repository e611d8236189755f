"""End-to-end jobs. Each takes ``(spark, source_dir)``: the session and the
folder holding the register's tables as ``<name>.parquet``."""
