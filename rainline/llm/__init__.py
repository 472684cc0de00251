"""Preparing training text: quality, duplicates, leaks, mixing, sharding, tokens.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame; :mod:`rainline.llm.queries` applies
them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to Python tasks carry this package's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
