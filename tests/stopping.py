"""Fault injection: fail a job after a run's files are written but before its completion marker is created."""

from contextlib import contextmanager
from unittest.mock import patch

from patronage.files import SharedPath


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopped_before_marker(prefix: str):
    original_touch = SharedPath.touch

    def touch_or_fail(path, name):
        if name.startswith(prefix) and name.endswith("_FINISHED"):
            raise Stopped(name)
        original_touch(path, name)

    with patch.object(SharedPath, "touch", touch_or_fail):
        yield
