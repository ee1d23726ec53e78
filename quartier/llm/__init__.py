"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing, sharding.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. ``queries`` provides a
built-in job for each operator. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
