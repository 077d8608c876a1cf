"""What Python workers remember: results by word, kept over the tasks of a worker."""

from __future__ import annotations

import gc
import sys
import types
from collections.abc import Callable
from itertools import islice


LONGEST = 64             # longer texts hardly recur and would fill the memory


class Remembered(dict):
    """``self[text]`` is compute(text), computed once for short texts in recent use.

    At most twice ``size`` results are held: when so many are new, those not
    used since the last time are forgotten.
    """

    def __init__(self, compute: Callable, size: int = 400_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value

    def forget(self, keep: int = 0) -> None:
        """Drop all results but the first ``keep``."""
        first = dict(islice(self.items(), keep))
        self.clear()
        self.update(first)
        self.older = {}


def per_worker(name: str, make: Callable):
    """An object that this Python process makes once.

    Functions travel to the workers by value, so their modules' globals end
    with each task; an entry in sys.modules lasts as long as the process.
    """
    store = sys.modules.setdefault("_shopflow_worker_memory", types.ModuleType("_shopflow_worker_memory"))
    if name not in store.__dict__:
        setattr(store, name, make())
        gc.freeze()      # it stays to the end, so the garbage collector need not search it again and again
    return getattr(store, name)
