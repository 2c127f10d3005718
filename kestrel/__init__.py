"""kestrel: recommendation, graph, text, tabular, regression and post-stream jobs on Spark.

Every job is a plain function over DataFrames, built from Spark SQL, ``pyspark.ml`` and
Structured Streaming so that Catalyst plans the shuffles and the work spreads over a cluster.

Layout:

* ``kestrel.sources``   – typed readers of the raw tables, loaders with quarantine, sinks.
* ``kestrel.functions`` – column expressions (tokenising, unit conversion, hashtags).
* ``kestrel.operators`` – DataFrame operators (similarity, graph search, splits, models…).
* ``kestrel.plans``     – complete jobs over a folder of tables, ``fn(spark, tables_dir, …)``.
* ``kestrel.streaming`` – the trending-hashtag stream.
"""

__version__ = "0.1.0"
