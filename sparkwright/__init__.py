"""sparkwright: composable Spark SQL, Structured Streaming and pyspark.ml jobs.

The package is organised by role:

* ``sources``   readers and writers for files, text folders, JSON, LIBSVM,
                databases, wide-column cells and message logs;
* ``functions`` Column-expression helpers (tokenisers, JSON, time parsing);
* ``operators`` DataFrame -> DataFrame building blocks (relational, layout,
                statistics, vector features, similarity search, evaluation,
                models and recommendation);
* ``streaming`` Structured Streaming jobs (windowed and running counts,
                keyed state, exactly-once ingest, offset audit);
* ``plans``     the named jobs, each a function ``(spark, data_dir)`` that
                reads the tables it needs from ``data_dir`` and returns the
                result DataFrame.
"""

__version__ = "0.1.0"
