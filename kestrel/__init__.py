"""kestrel: membership and commerce data jobs on Spark.

The package is a set of plain functions over DataFrames:

* ``kestrel.sources``   readers and writers (CSV, JSON payloads, binary files, JDBC, Parquet zones)
* ``kestrel.functions`` column expressions (date parsing, name splitting, validation rules)
* ``kestrel.operators`` DataFrame-to-DataFrame jobs (membership, commerce, quality, cases, sketches)
* ``kestrel.streaming`` Structured Streaming jobs built on the same operators
* ``kestrel.plans``     ready-made jobs that read a folder of tables and return a result

Nothing here creates a SparkSession or reads a fixed path; callers pass both.
"""

__version__ = "0.1.0"
