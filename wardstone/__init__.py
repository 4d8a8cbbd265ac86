"""wardstone: a Spark-native warehouse of incident records from two cities.

The package cleans two differently shaped incident feeds, maintains insert-only
and slowly changing dimensions (types 1, 2 and 3), resolves surrogate keys,
audits data quality, loads incident and summary facts and answers comparative
reports.  Everything is expressed as DataFrame operations so that Catalyst and
the shuffle machinery do the heavy lifting on a cluster.

Sub-packages:

* ``functions`` - column expressions (strict timestamp parsing, exact rounded
  ratios, labels).
* ``sources``   - readers for the raw feeds, CSV hand-off files and a versioned
  table store with atomic publication.
* ``operators`` - general relational building blocks (dense numbering,
  deduplication, key lookups, SCD merges, data-quality checks, ranking).
* ``plans``     - the two-city warehouse composed from the operators: staging,
  member extraction, dimensions, facts, summaries, reports and the full load.
* ``streaming`` - Structured Streaming versions of staging, upserts, windowed
  counts and quarantine.
* ``jobs``      - one callable per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
