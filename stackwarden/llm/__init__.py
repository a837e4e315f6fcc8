"""Operators that turn a text corpus into training data for language models.

The input is a DataFrame of documents (integer `doc_id` and `text`) or of web pages (`page_id`,
`url` and `html`). All operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of name. Filters, which return rows from their input,
  pass them through unchanged.

Each operator documents how it handles null IDs, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
