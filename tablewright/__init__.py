"""tablewright: table analytics and table upkeep as plain Spark DataFrame functions.

Subpackages:

* ``sources``   - readers and writers for Parquet, CSV, JSON, text and catalog tables.
* ``functions`` - Column-level helpers (strings, dates, rule tags, aggregates).
* ``operators`` - DataFrame-to-DataFrame operators (filters, joins, aggregates,
  windows, top-k, table changes, hierarchies, history checks, sketches).
* ``tables``    - versioned Parquet snapshots, partition layouts, compaction and vacuum.
* ``streaming`` - Structured Streaming jobs (per-batch and running word counts,
  de-duplication, late-event routing, streaming merges).
* ``plans``     - ready-made jobs over the standard tables, each a function
  ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
