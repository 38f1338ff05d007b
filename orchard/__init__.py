"""orchard: recommendation, segmentation, churn and market-basket analytics on Spark.

Every operator takes and returns DataFrames and runs on Spark SQL and
``pyspark.ml``. The sub-packages are:

``sources``    readers for the raw tables and the plain-text exchange formats
``functions``  column expressions (vector arithmetic, till-time parsing)
``operators``  reusable DataFrame operators (cleaning, windows, scoring, metrics, fits)
``plans``      the named jobs, each a function ``(spark, data_dir) -> DataFrame``
``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
