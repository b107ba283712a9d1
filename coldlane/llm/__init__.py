"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a ``text`` column and returns the same rows with result
columns added. An input column with the same name as a result column is overwritten; all others pass
through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
