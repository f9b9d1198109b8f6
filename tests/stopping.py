"""Test helpers for spying on calls and injecting failures mid-job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def calls_to(
    owner: object, name: str, stop_at: int | None = None, stop_after: int | None = None
) -> Iterator[list[tuple]]:
    """Record each call's positional arguments, optionally injecting a failure.

    Raise `SimulatedCrash` before call `stop_at` or after call `stop_after` (both 1-based).
    """
    original, calls = getattr(owner, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        call_number = len(calls)
        if call_number == stop_at:
            raise SimulatedCrash
        result = original(*args, **kwargs)
        if call_number == stop_after:
            raise SimulatedCrash
        return result

    with patch.object(owner, name, spy):
        yield calls
