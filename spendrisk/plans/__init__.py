"""End-to-end reports over a directory of input tables.

Each report is a function that takes `(spark, data_dir)` and returns a DataFrame. Reports that also
publish tables accept an `output` directory, which defaults to a shared, session-scoped directory.
"""
