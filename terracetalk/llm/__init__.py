"""Operators that prepare a text corpus and its embeddings for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and
``embedding``. Task code is pickled by value, so executors need only its dependencies (numpy,
pyarrow, regex, tokenizers and xxhash) installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
