"""ringload: export Parquet datasets into primary-keyed tables with Spark.

The package is a set of DataFrame jobs:

* ``plans`` holds the keyed table (spec, loads, completion markers, live view)
  and the jobs built on it: bulk and batched exports, reports over ratings,
  recommendation lists, model configurations and the export log.
* ``operators`` holds the reusable DataFrame steps: latest-write-wins upserts
  and copy removal, time-to-live expiry, size- and token-based layouts
  (including row-balanced token ranges), rate limiting and row normalisation.
* ``functions`` holds column functions: JSON encode/decode, the Java string
  hash used for model signatures, ring tokens and keyed-store type names.
* ``sources`` reads inputs and talks to the (shared) file system.
* ``streaming`` keeps keyed tables current from Structured Streaming sources.
* ``cli`` runs the exports, compaction and table summaries from a scheduler.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
