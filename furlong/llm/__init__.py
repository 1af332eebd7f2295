"""Training corpus preparation: filtering, deduplication, source mixing and tokenisation.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, they handle edge cases as follows.

- Null text is treated as empty, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are allowed. Output columns overwrite input columns of the same name.
- Per-document operators return one row per input row, regardless of its id.
- Cross-document operators treat rows that share an id as one document, using the maximum ``text``
  value. Rows with a null id cannot be referenced in a result, so they are not compared: reports
  omit them, and functions that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
