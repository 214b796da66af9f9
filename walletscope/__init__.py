"""Client wallet analytics on Spark.

Estimates how much of each corporate client's banking activity the bank
captures, and where the largest gaps lie, from three ledgers (payment legs,
cross-border payments, trade instruments), statement figures extracted from
annual reports, report pages, written notes and an analyst question log.

Layout:

* ``sources``   -- declared schemas, table loading, table sinks.
* ``functions`` -- column-expression helpers (rounding, tolerances, text).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs over a folder of input tables, one per result.
* ``streaming`` -- Structured Streaming and incremental versions of jobs.
"""

__version__ = "0.1.0"
