"""Make the package's Python task code available to executors.

Functions passed to ``mapInPandas`` or ``applyInPandas`` are pickled on the
driver.  Registering the package for pickling by value sends the code with
the task, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

_done = False


def ship_package() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["panelfold"])
    _done = True
