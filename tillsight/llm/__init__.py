"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

All operators handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Text is never truncated.
* Rows with the same id and text are always treated as a single document.
* Rows with a null id are processed normally and ordered after all rows that have an id.
* Operators that return the input rows preserve extra columns, unless an output has the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
