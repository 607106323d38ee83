"""State that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_NAME = "vigil_worker_state"


def worker_state(key: str, make: Callable[[], object]):
    """The object that ``make`` builds once per Python worker process for ``key``.

    Spark reuses its Python workers, so tokenizers, models and caches built here serve
    all tasks that a worker runs instead of one.
    """
    kept = sys.modules.setdefault(_NAME, types.ModuleType(_NAME)).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]
