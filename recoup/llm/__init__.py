"""Text corpus preparation for language-model training: extraction, filtering, privacy, packing.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
