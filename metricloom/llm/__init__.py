"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. They all follow these rules:

- Null text is treated as an empty string. A null ``doc_id`` or ``lang`` is an ordinary value.
- The output has one row per input row, so duplicate rows produce duplicate results and empty input
  produces empty output.
- Other columns are ignored or passed through, unless an output column of the same name overwrites
  them.
- Texts are processed whole. A task needs enough memory for a few megabytes of text or for its
  longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
