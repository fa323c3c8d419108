"""Results that a Python worker remembers, within a bound in bytes.

Spark keeps its workers for later jobs, and with them all that a process holds. So
an operator that begins to remember lets go of what others remembered before it.
"""

from __future__ import annotations

import weakref

import pyarrow as pa

_ALL: weakref.WeakValueDictionary = weakref.WeakValueDictionary()


class Remembered(dict):
    """A dictionary whose entries take at most about ``limit`` bytes.

    When half of that is full, its entries become the older half and replace the one
    before; what is recalled from there is kept on.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.held = limit, 0
        self.older: dict = {}
        _ALL[id(self)] = self

    def add(self, key, value, size: int):
        """Remember ``value`` and return it; ``size`` is about what the entry takes."""
        if 2 * (self.held + size) > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        if 2 * size <= self.limit:
            self[key] = value
            self.held += size
        return value

    def forget(self) -> None:
        self.clear()
        self.older, self.held = {}, 0


def keep_only(*used: Remembered) -> None:
    """Free what this process remembers beside ``used``; called when a task begins."""
    kept = {id(memory) for memory in used}
    for key, memory in list(_ALL.items()):
        if key not in kept:
            memory.forget()
    pa.default_memory_pool().release_unused()
