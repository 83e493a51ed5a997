"""Values that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any


def kept(key: object, make: Callable[[], Any]) -> Any:
    """The value that ``make`` gave for ``key`` when this process first asked for it.

    The package's functions are sent along with each task, so their own module variables start
    afresh every time; a module registered by name lasts as long as the process.
    """
    values = sys.modules.setdefault("newsrank_worker_state", ModuleType("newsrank_worker_state")).__dict__
    if key not in values:
        values[key] = make()
    return values[key]
