"""Operators that turn a raw text corpus into training data for language models.

Each module is a Spark job over a table of documents, pages or embeddings. The batch-level
computations that run inside tasks are in :mod:`basketlens.llm.kernels`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
