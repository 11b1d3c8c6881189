"""Operators that prepare a text corpus for training a language model.

All take a table of documents with ``doc_id`` and ``text`` columns and follow these rules, plus any they document:

- Null text is treated as empty. In any other column, null is a distinct value and sorts last.
- Texts are never truncated, regardless of length.
- Duplicate rows are counted separately, and each gets a result.
- Empty input produces an empty result with the usual schema.
- Extra columns never collide with an operator's own columns: reports drop them, and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
