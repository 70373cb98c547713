"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise, null text
is treated as empty, every input row produces its own result even if its id is null or duplicated, and
other columns are passed through or ignored, regardless of their names. Text is never truncated on read, and
empty input produces empty output. The embedding operators document their own input contracts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
