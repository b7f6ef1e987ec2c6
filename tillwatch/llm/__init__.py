"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

They read a ``text`` column and, where rows need an identifier, an integer ``doc_id``. See README.md in this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
