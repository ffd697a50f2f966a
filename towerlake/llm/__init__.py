"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- rows with a null ``doc_id`` cannot be referenced and are ignored;
- rows that share a ``doc_id`` are treated as duplicates of one document;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
