"""tempora: Spark DataFrame jobs over timestamped business records.

The package is organised by role:

* ``tempora.sources``   - table loading, text-feed parsing and text writers
* ``tempora.functions`` - column-level helpers (dates, text, measures)
* ``tempora.operators`` - reusable DataFrame-to-DataFrame operators
* ``tempora.plans``     - the named analytical queries, grouped by domain
* ``tempora.streaming`` - restartable Structured Streaming jobs

Every query is a plain function ``name(spark, tables, **params)`` that reads
``<tables>/<table>.parquet`` and returns a lazy DataFrame; nothing is collected
to the driver.
"""

__version__ = "0.1.0"
