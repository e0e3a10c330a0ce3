"""Operators that turn web pages, documents and embeddings into training data for language models.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
