"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way: rows with a null ID are dropped, rows are deduplicated by ID
(keeping the lexicographically greatest text), null text is treated as an empty string, extra columns are
ignored, and empty input yields an empty result. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
