"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from pyspark import cloudpickle

import peerlift

# Pickle task code by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(peerlift)
