"""Relational building blocks the jobs are composed of: keep-one deduplication,
distributed numbering and top-N, checked dimension joins, slices of dated rows,
quality checks and frequent itemsets."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
