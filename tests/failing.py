"""Fault injection helpers for testing recovery after a restart."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillsight.sources.batch_tables import BatchTable


@contextmanager
def stopping_after(table: str, batch: int) -> Iterator[None]:
    """Inject a failure right after ``batch`` is appended to ``table``; assert the block raises."""
    original_append = BatchTable.append

    def append_then_fail(self, batch_id, df):
        original_append(self, batch_id, df)
        if (self.name, batch_id) == (table, batch):
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "append", append_then_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
