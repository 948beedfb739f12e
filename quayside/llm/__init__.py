"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as empty,
a null ID is a valid ID, and extra columns are ignored or passed through regardless of their names.
Text of any length is processed without truncation, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
