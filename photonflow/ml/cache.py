"""Models kept in a Python worker between its tasks."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Hashable

MAX_MODELS = 4
_LOADED: OrderedDict = OrderedDict()


def load_once(key: Hashable, load: Callable):
    """The model under ``key``, loaded on its first use in this worker; the latest few stay loaded."""
    if key not in _LOADED:
        _LOADED[key] = load()
        if len(_LOADED) > MAX_MODELS:
            _LOADED.popitem(last=False)
    _LOADED.move_to_end(key)
    return _LOADED[key]
