"""tablewarden: table-driven data-quality checks as Spark jobs.

The library reads business tables (locally or through a named link to a
warehouse), runs a registry of checks against them and keeps a log of the
results.  Every job is expressed with the DataFrame / Spark SQL API so that
Catalyst prunes columns, pushes filters into the scan and plans the shuffles.

Sub-packages:

* ``sources``    -- named links and declared schemas of the checked tables.
* ``functions``  -- column expressions shared by all jobs (missing values,
  byte widths, note parsing, second flooring, ...).
* ``operators``  -- reusable table operators (projection, null filter, sort,
  conforming, deduplication, versioned publishing, merges, version history,
  connected components, sketches, robust statistics).
* ``plans``      -- the checker and the reports built on it, one function per
  job, each taking ``(spark, root)``.
* ``streaming``  -- the Structured Streaming variants of the jobs.
"""

__all__ = ["session"]
