"""Operators that prepare text, pages and vectors for language-model training.

Every operator takes DataFrames with the columns it names, tolerates further
columns, and returns a DataFrame.  ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
