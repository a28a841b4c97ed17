"""sparkmine: clustering, nearest neighbours, sorting, text indexing and keyword
deduplication as composable Spark DataFrame jobs.

Every operator is a plain function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and it runs unchanged from ``local[8]`` to a
large cluster.
"""

__version__ = "0.1.0"
