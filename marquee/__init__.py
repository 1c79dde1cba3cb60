"""marquee: reporting, table maintenance and integrity jobs for a film-rental business on Spark.

The library is organised as

* ``sources``   - declared table schemas, typed readers and run-scoped writers;
* ``functions`` - small Column helpers (labels, size formatting, period bounds);
* ``operators`` - reusable relational building blocks (dedupe, latest-per-key, gap
  search, key assignment, inserts, deletes, integrity checks, tree walks, storage);
* ``plans``     - the named jobs and reports, each a function ``(spark, root, ...)``;
* ``streaming`` - Structured Streaming jobs over arriving payment, rental and comment files.

Everything runs as DataFrame plans; no row passes through a Python worker.
"""

__version__ = "0.1.0"
