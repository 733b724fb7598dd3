"""Operators that prepare a text corpus for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other
columns. Unless documented otherwise, they all follow these rules:

* Texts are never truncated. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
* Each input row produces one output row, so empty input produces empty output.
* Rows with the same id and text are duplicates of one document and get the same result. Rows with
  the same id but different text are distinct documents. Null ids sort last.
* Other columns pass through, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
