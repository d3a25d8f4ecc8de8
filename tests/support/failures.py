"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject an error on the nth call to `method` and assert that the enclosed job fails with it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("stopped by the test")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_once)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
