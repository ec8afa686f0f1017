"""Text corpus preprocessing for language model training.

Unless documented otherwise, every operator follows these rules:

* Null text is treated as an empty string. Texts are never truncated.
* Each input row produces one output row, even if its ID is null or duplicated.
* Empty input produces an empty result with the usual schema.
* Columns that an operator does not read never affect its result. When input columns are passed
  through, an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
