"""Operators that prepare text, page and vector tables as training data.

Every operator takes DataFrames and returns DataFrames. Python code runs only
inside tasks, on Arrow batches, and is shipped with the task, so executors need
the third-party packages an operator names but no installed copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
