"""Prepare text for language model training: extract, filter, deduplicate, scrub, score, encode and shard.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text``. Both columns may contain
nulls and duplicates: null text is treated as empty, and each duplicate row gets its own result. Operators
that return documents pass other columns through, overwriting any that share a name with an output column.

Nothing else in riskmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not riskmill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
