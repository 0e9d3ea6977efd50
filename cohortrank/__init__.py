"""cohortrank: rank prediction and evaluation within cohorts, as Spark jobs.

A cohort (a draft board) is a group whose members are ranked against each
other; the library reads the stored cohort rows and fetched pages, cleans and
encodes them, fits linear, tree, pairwise-boosted and neural models, turns
scores into ranks within each board, blends models and measures pick error
with leave-one-year-out validation.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (Arrow-batched UDFs and per-partition
# page parsing) are shipped by value, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["spec"]
