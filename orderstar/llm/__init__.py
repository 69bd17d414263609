"""Operators that turn web pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes full texts,
treats null text as empty, ignores columns it doesn't reference, and returns an empty result for
empty input. Each operator documents how it handles ties, duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
