"""Merge loads into stored tables idempotently, rejecting a load ID reused with different data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from quoteloom.runtime import run_concurrently
from quoteloom.sources.datasets import compute_fingerprint
from quoteloom.tables.counts import TotalsTable, WindowTable
from quoteloom.tables.leverage import LeverageTable


def merge_load(
    tables: Sequence[TotalsTable | WindowTable | LeverageTable],
    df: DataFrame,
    load_id: int,
) -> None:
    """Merge ``df`` into each table that does not have this load yet.

    A fingerprint of the rows is stored with the load ID. Retrying a load completes any unfinished
    merges without double counting; reusing its ID with different rows raises a ``ValueError``.
    """
    fingerprint = compute_fingerprint(df)
    for table in tables:
        attempts = table.folder.names(f"_loads/{load_id}")
        if table.needs(load_id):
            table.folder.create(f"_loads/{load_id}/{len(attempts):06d}_{fingerprint}")
        elif not attempts or attempts[-1].partition("_")[2] != fingerprint:
            raise ValueError(
                f"load {load_id} of {table.folder.path} had other rows;"
                f" new ones need a load_id above {table.updates.last_batch()}"
            )
    run_concurrently(
        df.sparkSession, *(partial(table.merge, df, load_id) for table in tables)
    )
