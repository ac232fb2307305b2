"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, operators read the
`doc_id` and `text` columns, and output columns overwrite input columns of the same name.
Texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
