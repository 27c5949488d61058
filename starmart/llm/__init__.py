"""Text preprocessing for language model training: filtering, deduplication, scanning, formatting and packing.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a ``text`` column.
Offsets are zero-based and measured in code points unless words or tokens are specified. Spans are end-exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
