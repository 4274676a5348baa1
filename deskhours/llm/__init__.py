"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with one document per row. ``doc_id`` is not a unique key: it may
be null or duplicated, and a duplicate row counts as a separate document. Null text is treated as
an empty string. Unless documented otherwise, an operator returns all input rows and columns with
its result columns added; a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
