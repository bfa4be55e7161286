"""Prepare text corpora for language model training: score, filter, deduplicate, format and mix.

Spark partitions, shuffles and joins the corpus; NumPy handles byte-level processing in each task.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
