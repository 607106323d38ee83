"""Operators that prepare text corpora for language-model training.

Packing, sharding, secret and license scans, toxicity, quality rules, language
identification, near-duplicate detection and byte-level tokenization, each as a
DataFrame job. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its Python functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
