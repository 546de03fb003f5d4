"""Account-inactivity analytics on Spark.

The library finds each account's latest activity, reports accounts that have
been silent for a chosen number of calendar months (or never posted), pages
that report, and turns reminder requests into an outbox of localized messages.
Every operator is a DataFrame transformation built from Spark's own functions.

Layout:

* ``sources``   -- declared schemas, validated readers, and table writers.
* ``functions`` -- Column expressions (cutoffs, labels, templates, folding).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one per report.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
