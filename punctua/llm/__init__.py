"""Operators that prepare a text corpus for training a language model.

Documents have ``doc_id`` and ``text`` columns; some operators also read ``lang`` or ``source``.
Operators named ``with_...`` add columns to their input, replacing any with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
