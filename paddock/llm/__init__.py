"""Operators that prepare text, chats, web pages and vectors as training data.

Functions that run inside tasks are shipped by value, so executors need numpy,
pandas and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
