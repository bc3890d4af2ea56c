"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch `owner.name` to fail after `after_calls` calls, and assert that the block raises that failure."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, call_or_fail)
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped by the test"
        ):
            yield
