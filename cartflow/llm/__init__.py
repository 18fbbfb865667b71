"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; some also require
``source`` or ``lang``. Each operator documents how it handles edge cases. Text length is limited
only by the memory needed for a single row.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
