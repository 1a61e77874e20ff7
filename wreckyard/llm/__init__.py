"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) and the
job that applies it to a folder of tables. Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with their code, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
