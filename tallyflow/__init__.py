"""tallyflow: text, log and event-stream analytics as composable Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (line cutting, Java-style splitting, strict and
  permissive parsing, the ``strLen`` string length).
- ``operators``: DataFrame-to-DataFrame building blocks (allow-lists, joins and
  co-grouping, aggregates, per-group and global ranking, approximate counts).
- ``sources``: readers and writers for text, JSON, Parquet, catalog tables and JDBC,
  plus parsers for the raw log tables.
- ``plans``: the named analytical queries, each as a pure transform and as a function of
  ``(spark, tables_dir)`` that reads its input tables.
- ``streaming``: Structured Streaming sources, windowed and running counts, stateful
  folds and replay-safe sinks.
"""

__version__ = "0.1.0"
