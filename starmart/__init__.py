"""starmart: turn wide, messy loan deliveries into a validated star schema on Spark.

The package is organised by role:

* ``functions``  -- Column builders (text parsing, calendar attributes, rules).
* ``operators``  -- DataFrame -> DataFrame building blocks (profiling, cleaning,
  surrogate keys, dimensions, fact, metrics, quality checks, maintenance).
* ``sources``    -- readers and writers (parquet inputs, CSV text, JDBC,
  versioned warehouse tables).
* ``plans``      -- whole jobs that read the input tables and return a result
  DataFrame; every job takes ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming jobs over the same inputs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
