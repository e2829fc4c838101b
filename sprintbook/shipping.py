"""Ship the package's task-side code with the tasks themselves.

Functions that run inside Python workers (the admission fold, the workbook codec, the
streaming state function) reference classes from this package. When the package is not
installed on the executors, registering those modules for pickling by value sends their
code along with each task, so jobs run the same on a bare cluster and on a laptop.
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

_TASK_MODULES = (
    "sprintbook.operators.ledger",
    "sprintbook.operators.admission",
    "sprintbook.sources.xlsx",
    "sprintbook.sources.sheets",
    "sprintbook.sources.exports",
    "sprintbook.streaming.admission",
)
_done = False


def ship_task_code() -> None:
    """Register the task-side modules for by-value pickling (idempotent)."""
    global _done
    if _done:
        return
    for name in _TASK_MODULES:
        try:
            module = importlib.import_module(name)
        except ImportError:
            continue
        cloudpickle.register_pickle_by_value(module)
    _done = True
