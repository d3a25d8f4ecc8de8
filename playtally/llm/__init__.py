"""Operators that turn a crawl into training data for language models.

Every operator takes DataFrames and reads only the columns listed in its docstring, so extra
columns never cause name collisions. `queries` applies each operator to a
directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
