"""Fault injection helpers for simulating a crash at a given commit or exhausting retries."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tickbook.sources import writing
from tickbook.sources.table import ChunkTable

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def disable_retry_backoff() -> AbstractContextManager:
    """Remove the delay between retries."""
    return patch.object(writing, "FIRST_PAUSE_SECONDS", 0)


@contextmanager
def stopping_at(
    table_name: str, commit: int = 0, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a table's n-th commit and expect the block to raise."""
    original_commit = ChunkTable.commit
    commit_counter = count()

    def failing_commit(table: ChunkTable, *args: object, **kwargs: object) -> object:
        is_creation = not args[0].commits
        if (
            is_creation
            or table.layout.name != table_name
            or next(commit_counter) != commit
        ):
            return original_commit(table, *args, **kwargs)
        if after:
            original_commit(table, *args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(ChunkTable, "commit", failing_commit), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
