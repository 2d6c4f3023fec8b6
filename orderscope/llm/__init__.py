"""Preparing text corpora for training language models.

Operators over a table of documents: quality rules, near-duplicate search,
removal of repeated passages, source mixing, tokenising, packing, scoring and
search; and URL filtering over a table of pages.  Each operator takes
DataFrames and column names; ``queries`` binds them to a folder of tables.

Python code of this package travels to the executors with each job, so they
need only PySpark, numpy, pyarrow and (for tokenising) tokenizers installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
