"""Text corpus preprocessing for language model training. The rest of the library does not depend on it.

- Filtering: ``quality``, ``toxicity``, ``language`` and ``decontamination``.
- Near-duplicate detection: ``simhash`` for text and ``projection_forest`` for embeddings.
- Cleaning: ``main_text`` for web pages and ``periodic_runs`` for repetitive text.
- Search: ``lexical_search``.
- Tokenization: ``bpe``, ``token_counts``, ``chat`` and ``packing``.
- ``queries``: one entry point per operator, each reading from a folder of corpus tables.

Operators read only the columns they require, so extra columns never collide with their output.
Operators that filter documents return the remaining rows with all columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
