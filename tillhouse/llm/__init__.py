"""Text preprocessing for LLM training: cleaning, filtering, deduplication, mixing and archiving.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Other columns pass through. An input column with the same name as an output column is overwritten.
- Rows with the same ID and text are the same document and get the same result. A null ID is treated as a regular ID.
- Texts are never truncated, and an empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
