"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators take
rows with ``doc_id`` and ``text``, treat null text as empty, and return one output row per input
row, including duplicate rows and rows with a null id.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
