"""LLM training data preparation: extraction, filtering, deduplication, search, mixing and tokenization.

Nothing else in the library imports this package. It requires NumPy, pandas, PyArrow, xxhash and tokenizers.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
