"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents. Unless its docstring says otherwise, an operator

- returns one row per input row, so duplicates are preserved and empty input gives empty output;
- processes each text without truncation and treats null text as an empty string;
- passes other columns through unchanged, including nulls, but overwrites any input column that
  has the same name as an output column.

`parkcast.llm.jobs` applies these operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
