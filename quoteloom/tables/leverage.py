"""The stored table of current leverage prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quoteloom import schemas
from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.leverage import drop_leverage_tombstones, with_current_leverage
from quoteloom.tables.changelog import Changelog

BY_OFFSET = ("seq",)
BY_PUBLISH_TIME = ("record_ms", "seq")


class LeverageTable(Changelog):
    """The latest leverage record for each symbol.

    Deletes are kept as tombstones so that a late-arriving older value cannot restore the key.
    """

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str] = BY_OFFSET
    ):
        super().__init__(spark, path, schemas.LEVERAGE_LOG, ["record_key"])
        self.order = order

    def merge(self, leverage_log: DataFrame, batch_id: int) -> None:
        """Apply a batch of upserts and deletes. Records may arrive in any order."""
        self.upsert(
            get_latest_per_key(leverage_log, self.keys, self.order),
            batch_id,
            self._newest,
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version per key. Ties keep the stored row, so redelivery is a no-op."""
        flagged = versions.selectExpr("*", "NOT is_change AS is_stored")
        return get_latest_per_key(flagged, self.keys, [*self.order, "is_stored"])

    def live(self, through: int | None = None) -> DataFrame:
        """Return one row per symbol that has a leverage, optionally as of batch ``through``."""
        return drop_leverage_tombstones(self.read(through))

    def enrich(self, quotes: DataFrame) -> DataFrame:
        """Add the current ``leverage`` to each quote, or null if its symbol has none."""
        stored = self.read(wanted=quotes.selectExpr("symbol AS record_key"))
        return with_current_leverage(quotes, drop_leverage_tombstones(stored))

    def changes(self, batch_id: int) -> DataFrame:
        """Return old and new leverage and ``outcome`` per symbol live before or after a batch."""
        old = self.live(batch_id - 1).selectExpr(
            "symbol", "seq old_seq", "leverage old_leverage"
        )
        new = self.live(batch_id).selectExpr(
            "symbol", "seq new_seq", "leverage new_leverage"
        )
        outcome = (
            when(col("old_seq").isNull(), "inserted")
            .when(col("new_seq").isNull(), "deleted")
            .when(col("old_seq") == col("new_seq"), "kept")
            .otherwise("updated")
        )
        return old.join(new, "symbol", "full").select(
            "symbol", "old_leverage", "new_leverage", outcome.alias("outcome")
        )
