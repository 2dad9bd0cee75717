"""Operators that turn a table of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that compute document
metadata read only the columns they reference, and filters pass all columns through unchanged, so
extra columns may have any name. Token IDs are stored in binary columns as little-endian unsigned
32-bit integers.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
