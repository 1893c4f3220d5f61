"""Ready-made jobs over the standard tables, each ``job(spark, data_dir) -> DataFrame``
reading ``<data_dir>/<table>.parquet`` with declared schemas:

* ``views``     - view events: top shows, de-duplication, shares, delays, gaps, sessions,
  estimates, a provider-by-country pivot and a standalone top-shows job (``main``).
* ``staff``     - employees and departments: window report, n-th salaries, summaries,
  supervisor lookups, hierarchy walks, interests, tenure, tags and flags.
* ``addresses`` - type 2 address history: as-of reads, checks, changes, type 2 and
  type 1 merges, a catalog round trip.
* ``metrics``   - metric pivots and ratios, inventory values, score-map merging.
* ``text``      - received lines, saved query texts and student record lines.
* ``upkeep``    - versioned tables, deletes, appends, layouts, compaction, inventories,
  vacuum, copies and version diffs.
* ``streams``   - the streaming jobs over the same tables read as file streams.

Each module keeps, beside a job, the SQL statement of its result where one exists.
"""
