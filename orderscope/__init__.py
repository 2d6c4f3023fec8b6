"""orderscope: order analytics on Apache Spark.

Reports, trends, timelines, data-quality checks, feed loading and synthetic
order generation for an e-commerce order table, written as DataFrame
transformations so that Catalyst plans them and executors run them.

Layout:

* ``sources``   - reading the order tables, raw CSV feed lines and the
                  customer directory; writing order CSV.
* ``functions`` - Column-level helpers: predicates, period labels, keyed
                  hashing for reproducible draws, text normalisation.
* ``operators`` - DataFrame -> DataFrame operators (reports, trends, ...).
* ``plans``     - jobs over a folder of tables with default parameters,
                  and multi-step jobs that write and resume.
* ``streaming`` - Structured Streaming jobs over the landing feed.
"""

__version__ = "0.1.0"
