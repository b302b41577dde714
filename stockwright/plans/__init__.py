"""Job definitions. Each job takes ``(spark, input_dir, settings)`` and returns its result.

A job reads and validates its input tables, composes operators, and writes its outputs under
``settings.output_dir``. A published report often has more columns than the job returns.

``sql`` holds a DuckDB reference query for each exact result; the tests compare the jobs against it.
"""
