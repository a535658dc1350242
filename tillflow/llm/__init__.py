"""Operators that prepare a text corpus for training language models.

All operators read ``doc_id`` (an integer) and ``text`` and handle edge cases consistently:

* Null text is treated as empty, and long texts are never truncated.
* Rows with a null id are ignored and excluded from the result.
* Rows with the same id are treated as duplicates and get the same result.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, regardless of name. If an operator passes its input columns
  through, an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
