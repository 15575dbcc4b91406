"""Merge changes into a table by rewriting only the affected partitions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakesmelt.operators.joins import join_null_safe
from lakesmelt.storage import staged_copy
from lakesmelt.tables.table import Table
from lakesmelt.tables.writers import Partition

# Takes the union of the changes and the existing rows in the affected partitions, and returns the rows to keep.
Resolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PendingMerge:
    """A staged, uncommitted merge: ``after`` will replace ``before`` in ``partitions``."""

    partitions: list[Partition]
    changes: DataFrame
    before: DataFrame
    after: DataFrame


def merge(
    table: Table, changes: DataFrame, resolve: Resolver, moving_keys: Sequence[str] = ()
) -> None:
    """Merge ``changes`` into ``table``, creating it if it does not exist.

    Pass ``moving_keys`` if a change can move a key to another partition; the partitions that currently hold
    those keys are then rewritten too. An interrupted merge is safe to retry as long as ``resolve`` is
    idempotent, meaning that applying the same changes twice gives the same rows.
    """
    if table.exists():
        with staged_merge(table, changes, resolve, moving_keys):
            pass
    else:
        table.overwrite_filled_partitions(resolve(changes))


@contextmanager
def staged_merge(
    table: Table, changes: DataFrame, resolve: Resolver, moving_keys: Sequence[str] = ()
) -> Iterator[PendingMerge]:
    """Like ``merge``, but yield before committing so that downstream tables can be updated first.

    This order ensures that a run interrupted between the two writes finds the same affected partitions on retry.
    """
    with staged_copy(table.spark, table.fitted(changes), "changes") as (_, changes):
        table.recover()
        existing_df = table.read()
        affected_df = changes
        if moving_keys:
            changed_keys_df = changes.select(*moving_keys).distinct()
            affected_df = changes.unionByName(
                join_null_safe(existing_df, changed_keys_df, moving_keys, "left_semi")
            )
        partitions = table.partitions_of(affected_df)
        before_df = existing_df.filter(table.within(partitions))
        with table.staged_rewrite(
            resolve(before_df.unionByName(changes)), partitions
        ) as after_df:
            yield PendingMerge(partitions, changes, before_df, after_df)
