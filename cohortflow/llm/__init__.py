"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and sharding.

The operators take a DataFrame of documents and follow these conventions:

- Null text is treated as an empty string. A word is a run of characters other than ASCII whitespace.
- Columns that an operator doesn't use are passed through, whatever their names. An input column
  whose name matches an output column (case-insensitively) is replaced by it.
- An empty input returns an empty DataFrame with the usual output schema.
- Multi-step operators run eagerly and write intermediate results to the shared checkpoint
  directory, so losing an executor only reruns one step's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
