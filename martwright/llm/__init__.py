"""Corpus preparation for LLM training: filtering, deduplication, scrubbing, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and return it with additional columns. They share
the following contract:

* Each input row produces one output row. Ids may be null or duplicated; duplicate rows are separate documents.
* Null text is treated as an empty string.
* Other columns pass through regardless of name, except that an added column replaces one with the same name.
* Results do not depend on input partitioning or row order.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only numpy, PyArrow and xxhash installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
