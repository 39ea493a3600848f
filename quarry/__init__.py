"""quarry: product and customer analytics as Spark jobs.

The package is organised by layer:

* ``quarry.sources``   - declared schemas, readers and table writers.
* ``quarry.functions`` - column expressions (time buckets, hashes, statistics).
* ``quarry.operators`` - reusable DataFrame operators (dedup, prefix sums,
  sessions, graph iterations, hypothesis tests).
* ``quarry.plans``     - the analytics jobs, one function per report, each
  taking ``(spark, data_dir)`` and returning a DataFrame.
* ``quarry.streaming`` - Structured Streaming jobs over the live logs.
"""

__all__ = ["session"]
