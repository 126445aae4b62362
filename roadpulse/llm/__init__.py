"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. :mod:`roadpulse.llm.queries` applies them
to stored tables of documents and web pages.
"""

import sys

from pyspark import cloudpickle

# Functions run by Spark tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
