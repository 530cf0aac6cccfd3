"""Fault injection for failing a job at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping_at(owner: object, step: str, after_it: bool = False) -> Iterator[None]:
    """Patch function ``step`` of a module or class to raise, and assert that the block fails."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
