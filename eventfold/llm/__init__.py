"""Prepare a text corpus for training: cleaning, scanning, scoring, searching, mixing and packing.

Every operator takes a documents DataFrame with an integer `doc_id` and a `text` column. Unless
documented otherwise, null text is treated as an empty string, text is never truncated, and empty
input produces an empty result. Operators that add columns preserve all input columns except those
they overwrite.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
