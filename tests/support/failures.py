"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from skylull.sources.storage import Storage


@contextmanager
def stopped_at(ending: str, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure when the block publishes a path with the suffix ``ending``.

    The error is raised just before publishing, or just after if ``published`` is true.
    """
    original_publish = Storage.publish

    def failing_publish(storage: Storage, source: str, target: str) -> None:
        if published or not target.endswith(ending):
            original_publish(storage, source, target)
        if target.endswith(ending):
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="for the test"
    ):
        monkeypatch.setattr(Storage, "publish", failing_publish)
        yield
