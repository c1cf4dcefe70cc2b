"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is
treated as empty, a null id is treated as a regular id, each input row produces an output row, and empty input produces
empty output. Additional columns may have any name: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
