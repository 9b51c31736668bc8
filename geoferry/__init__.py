"""geoferry: replicate permit tables and work out where their records are, on Spark.

The package is organised by the role each piece plays in a Spark job:

* ``sources``   -- readers and writers: table locations, JSON exports, staged
                   atomic loads, the audit table.
* ``functions`` -- column expressions: WKT parsing and export, planar measures,
                   the BC Albers inverse projection, text helpers, and the
                   Arrow-batched geometry and string-distance kernels.
* ``operators`` -- DataFrame-to-DataFrame building blocks: grid spatial joins,
                   name matching (exact, pattern, fuzzy, parcel), reductions.
* ``plans``     -- whole jobs: permit location, feature location, geocoding,
                   replication and audit, data-quality reports.
* ``streaming`` -- Structured Streaming versions of the ingest and locate jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
