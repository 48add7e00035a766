"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: it takes a ``documents`` DataFrame (``doc_id``,
``text``) or an ``embeddings`` DataFrame and returns a DataFrame. ``queries``
applies the operators to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the tasks, so executors need
# only PySpark, numpy and pyarrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
