"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators follow these conventions:

- A corpus is a DataFrame with ``doc_id`` and ``text``. Null text is treated as an empty string.
- Operators that annotate documents return ``doc_id`` and their own columns, one row per input
  row, even if ids are null or duplicated. They ignore all other columns.
- Operators that filter, rewrite or duplicate documents return exactly the input columns,
  regardless of their names. If they modify the text, they update ``n_chars`` when present.
- Texts are never truncated, regardless of length. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
