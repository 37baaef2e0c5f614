"""Preparation of training text: filtering, deduplication, privacy, mixing and tokens.

Each module holds one operator over a table of documents, vectors or captures.
Nothing else in the library imports this subpackage.

Functions that run inside tasks travel with the job, so executors need the
third-party packages that they use, but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
