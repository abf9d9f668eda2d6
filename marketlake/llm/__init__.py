"""Operators that prepare text and embeddings for training language models.

They take documents with ``doc_id`` and ``text`` (some also require ``source``), or vectors with ``vec_id`` and
``embedding``. Columns added by an operator overwrite input columns with the same name, and all
other columns pass through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
