"""Service-wide settings that a deployment can override."""

from collections.abc import Sequence
from dataclasses import dataclass

from quoteloom import records
from quoteloom.defaults import DEFAULT_TOPIC, RETENTION_MS, ROUTES, WINDOW_MS


@dataclass(frozen=True)
class Settings:
    """Routing, window and schema ID settings shared by the streaming service and its backfill.

    ``single_log`` indicates that ``seq`` orders all quotes by arrival. This does not hold across
    topic partitions, in which case a streamed quote's lateness depends only on earlier batches.

    ``max_batch_bytes`` limits how much a micro-batch reads from a directory of log files. Set it
    only if the files' modification times follow log order.
    """

    routes: Sequence[tuple[str, str]] = ROUTES
    default_topic: str = DEFAULT_TOPIC
    width_ms: int = WINDOW_MS
    retention_ms: int = RETENTION_MS
    single_log: bool = True
    max_batch_bytes: int | None = None
    untimed_quote_schema_id: int = records.UNTIMED_QUOTE_ID
    quote_schema_id: int = records.STOCK_QUOTE_ID
    leverage_schema_id: int = records.LEVERAGE_PRICE_ID
    routed_schema_id: int = records.PROCESSED_QUOTE_ID
    window_schema_id: int = records.QUOTES_PER_WINDOW_ID

    @property
    def grace_ms(self) -> int:
        """The grace period during which a window accepts quotes after its end time."""
        return self.retention_ms - self.width_ms

    @property
    def quote_versions(self) -> dict[int, records.Record]:
        """The quote schema versions, keyed by schema ID."""
        return {
            self.untimed_quote_schema_id: records.UNTIMED_QUOTE,
            self.quote_schema_id: records.STOCK_QUOTE,
        }
