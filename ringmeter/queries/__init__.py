"""Jobs and reports exposed as functions of ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Inputs are read-only. Queries that modify tables run against an isolated store in the shared directory.
"""
