"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

All operators follow the same conventions:

- They preserve all input rows and columns and append their output columns. An input column with the same name as an
  output column is overwritten; no other names are reserved. Empty input gives an empty result with the same schema.
- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by the composite key of id and text. Rows with the same key are treated as one document and
  receive the same result. Null ids sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
