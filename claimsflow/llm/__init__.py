"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column, and returns each row with result columns added. All operators handle edge cases the same way:

- Other columns pass through unchanged, regardless of their names. A column with the same name as a
  result column is overwritten.
- Rows with the same id and text count as one document, and each gets that document's result.
  Rows that share only an id are different documents.
- Null ids sort last.
- Empty input produces an empty result with the usual schema.
- Texts are always read in full. Task memory scales with the longest text, not the corpus size.

The operators lower the Arrow batch size to 8 MB unless it is already set on the session.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
