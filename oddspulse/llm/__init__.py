"""Text preprocessing for language models: cleaning, deduplication, decontamination, formatting and tokenization.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
