"""Failpoints that simulate a job crashing while it publishes a release."""

from contextlib import contextmanager
from itertools import count

import pytest

from recoup.filesystem import FileSystem

_original_create_text = FileSystem.create_text
_failpoints_by_root = {}


def create_text_or_stop(files: FileSystem, name: str, text: str) -> None:
    """Test replacement for ``FileSystem.create_text`` that runs the root's failpoint, if any."""
    root = files.qualified_root().removeprefix("file:")
    _failpoints_by_root.get(root, _original_create_text)(files, name, text)


@contextmanager
def stopped_at_release(root: str, number: int = 1, published: bool = False):
    """Inject a failure at the block's n-th release in ``root`` and assert that it is raised.

    The failure occurs just after publishing if ``published`` is true, otherwise just before.
    """
    attempts = count(1)

    def inject_failure(files: FileSystem, name: str, text: str) -> None:
        attempt = next(attempts)
        if attempt < number or published:
            _original_create_text(files, name, text)
        if attempt == number:
            raise RuntimeError("stopped by the test")

    _failpoints_by_root[root] = inject_failure
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _failpoints_by_root[root]
