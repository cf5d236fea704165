"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Extra columns may have any name: reports ignore them, and filters and transforms pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
