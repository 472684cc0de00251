"""rainline: Spark jobs that enrich taxi trips with the rain of their pickup minute.

The package is organised by role:

* ``sources``   -- reading raw line files and line tables into typed DataFrames
* ``functions`` -- column expressions (parsing, minute keys, checksums)
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, last-wins,
  task-log analytics, total-order sort)
* ``plans``     -- whole jobs that read tables or files and write results
* ``streaming`` -- Structured Streaming versions of the incremental jobs

Every operator is written with built-in Spark SQL expressions so that Catalyst
can push filters and projections into the scans and keep work inside
whole-stage code generation.
"""

__version__ = "0.1.0"
