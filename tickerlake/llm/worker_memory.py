"""What Python workers remember between texts and tasks.

Workers live on from one job to the next. So a worker keeps the memory of one operator
only, the latest, and nothing in it grows with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

#: Longer words, often encoded data, are rarely met again and aren't kept.
LONGEST_KEY = 64

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for ``key``; it is kept until the worker asks for another key."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


class Remembered(dict):
    """Results of ``work`` for words; each is worked out when first met.

    When it is full, only the words met since it was last full are kept at hand.
    This bounds its memory and changes no result.
    """

    def __init__(self, work: Callable[[Any], Any], limit: int):
        super().__init__()
        self.work, self.limit, self.before = work, limit, {}

    def __missing__(self, key: Any) -> Any:
        if len(key) > LONGEST_KEY:
            return self.work(key)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.work(key)
        self[key] = value
        return value
