"""Ship this package's Python code to the executors with the tasks that run it.

Pandas functions (``applyInPandas``, ``mapInPandas``) are pickled on the
driver. Registering the package for pickling by value sends the helper code
with them, so Python workers need only PySpark, NumPy and pandas installed,
not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_DONE = False


def ship_package() -> None:
    global _DONE
    if not _DONE:
        cloudpickle.register_pickle_by_value(sys.modules["cdrlens"])
        _DONE = True
