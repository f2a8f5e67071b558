"""Text corpus preparation for model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its task functions are pickled by value and
shipped with each job, so executors need the ``llm`` extra's dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
