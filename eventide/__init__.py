"""eventide: commerce and marketing event analytics on Apache Spark.

The package is a library of ``DataFrame -> DataFrame`` operators and the jobs
built from them:

* ``sources``   - typed readers for the event and raw tables, topic decoding,
                  landing and incremental reads.
* ``functions`` - column expressions shared by the operators (money in cents,
                  ISO-8601 parsing, HMAC signatures, contact normalisation).
* ``operators`` - relational building blocks: deduplication, event-time
                  windows, commerce metrics, identity resolution, type 2
                  history, data quality and marts.
* ``plans``     - the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming forms of the windowed commerce jobs.
"""

__version__ = "0.1.0"
