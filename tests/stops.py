"""Fault injection to simulate a job crashing at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from lakesmelt.tables.table import Table


@contextmanager
def stop_at(
    method: str, table_name: str, *, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure into ``Table.<method>`` for ``table_name`` and assert that the block raises it.

    The failure occurs before the call, or after it if ``afterwards`` is true.
    """
    original = getattr(Table, method)

    def inject_failure(table: Table, *args, **kwargs):
        if not table.name.endswith(f".{table_name}"):
            return original(table, *args, **kwargs)
        if afterwards:
            original(table, *args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, method, inject_failure)
        yield
