"""marlin: table-level analytics on Spark.

Operators take and return DataFrames. ``marlin.plans`` wires them into named
jobs over the project's Parquet tables; each job is a function of
``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
