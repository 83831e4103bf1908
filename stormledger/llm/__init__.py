"""Text preprocessing for language model training: filtering, deduplication, scoring, search, mixing and packing.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Extra columns may have any name.
Operators never truncate a text, regardless of its length, and tasks process a few megabytes of text at a time.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with each task, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
