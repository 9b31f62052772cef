"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Every operator takes a DataFrame of documents with `doc_id` and `text` columns, plus `source` where
required. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value, so this library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
