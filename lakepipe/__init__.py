"""lakepipe: ingest, convert, version and query tables with Spark.

The package is a set of plain functions that take and return Spark
DataFrames. Sub-packages:

* ``sources``   - readers: flow CSV, object stores, topics, catalogs, JDBC
* ``functions`` - column expressions: decoding, parsing, keys, text checks
* ``operators`` - DataFrame-to-DataFrame building blocks: profiles, offsets,
                  reply parsing, prompt rendering
* ``tables``    - a versioned table (snapshots, history, time travel,
                  add/rename column, update) over plain Parquet folders
* ``streaming`` - Structured Streaming ingest, replay protection, KPIs
* ``inference`` - model calls over text columns with Arrow batches
* ``plans``     - end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
