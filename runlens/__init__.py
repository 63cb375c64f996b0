"""runlens: website-monitoring analytics on Spark.

Browser test runs arrive with HTTP Archive (HAR) logs. runlens reduces each
run to its wall-clock span and its counts of 2xx, 4xx and 5xx responses,
keeps those rows in a day-bucketed statistics table that is updated in batch
or by Structured Streaming, and answers time-bounded, newest-first lookups
for one test case or a whole table of requests at once.

Every operator is a ``DataFrame -> DataFrame`` function or a Column
expression built from Spark's own functions, so Catalyst plans the work and
the JVM runs it; no Python code touches rows.
"""

__version__ = "0.1.0"
