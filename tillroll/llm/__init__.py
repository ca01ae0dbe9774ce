"""Operators that turn raw text into training data for language models.

Text operators read the columns `doc_id` (an integer) and `text`; vector operators read `vec_id`
and `embedding`. Other columns are never read, so they cannot cause name collisions.

Task code is pickled by value, so Tillroll does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
