"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents or web pages; the functions
ending in ``_job`` take ``(spark, data_dir)`` and run it over a stored table.
Functions that run inside Python tasks are shipped with the job, so the
executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
