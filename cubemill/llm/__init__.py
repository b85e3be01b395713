"""Operators that turn a text corpus into training data for language models.

Unless stated otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a
``text`` column. Extra columns may have any name. Reporting operators ignore them, and operators
that filter or transform documents pass them through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
