"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Throughout the package:

* Null text is treated as an empty string, and text is always processed in full.
* Reporting operators return only their own output columns. Operators that filter or rewrite
  documents pass all other columns through unchanged, regardless of their names.
* Empty input produces empty output.

Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Serialize functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
