"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with the columns ``doc_id`` and ``text``. Unless it says otherwise, it returns
every input row with its columns and adds its own, so these rules hold for all of them:

- A null text is treated as an empty one, and texts of any length are processed whole.
- ``doc_id`` may be null or repeated, and so may whole rows. Each row still gets one result row.
- Other columns are carried along unread. One that has the name of a result column is replaced.
- An empty table gives an empty result with the usual columns.

The package's functions are sent to the executors with each job, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
