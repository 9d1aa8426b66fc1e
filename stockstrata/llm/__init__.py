"""Operators that prepare a text corpus for training a language model.

All operators handle edge cases the same way:

* They read only the columns they name, so extra input columns never cause name collisions.
* Rows with a null id are dropped, since they cannot be referenced.
* Rows are deduplicated by id; see ``corpus.deduplicate_by_id``.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated, regardless of length.

Each operator documents how it handles null and empty values. Intermediate results are written to the session's
``spark.checkpoint.dir``, so losing an executor only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
