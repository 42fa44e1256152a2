"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise, inputs
have an integer ``doc_id`` and a ``text`` column, and null text is treated as empty. Extra columns
may have any name, but are overwritten if the name collides with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
