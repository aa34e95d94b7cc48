"""Named queries. Each takes ``(spark, data_dir)`` and wires the input tables to a job."""
