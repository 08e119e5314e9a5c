"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Each operator reads only its documented columns, so extra columns cannot cause name collisions, and returns a narrow
DataFrame of decisions to apply with ``decisions.replicate_documents``. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and tokenizers installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
