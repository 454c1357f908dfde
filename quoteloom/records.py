"""Avro record schemas that the service shares with producers and consumers."""

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """An Avro field and its DataFrame column. An optional field is a union with null."""

    name: str
    column: str
    kind: str
    optional: bool = False


@dataclass(frozen=True)
class Record:
    """A flat Avro record of strings, longs and doubles."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def avro_schema(self, namespace: str | None = None) -> str:
        """Return the Avro schema as a JSON string. Optional fields default to null.

        Readers that use generated classes resolve them by ``namespace`` and record name.
        """
        fields = [
            (
                {"name": field.name, "type": ["null", field.kind], "default": None}
                if field.optional
                else {"name": field.name, "type": field.kind}
            )
            for field in self.fields
        ]
        name_attrs = {"name": self.name} | (
            {"namespace": namespace} if namespace else {}
        )
        return json.dumps({"type": "record", **name_attrs, "fields": fields})


# Field names, types and order must match what the topics' producers and consumers expect.
_SYMBOL = Field("symbol", "symbol", "string")
_TRADE_VALUE = Field("tradeValue", "trade_value", "double")
_TRADE_TIME = Field("tradeTime", "trade_time", "long", optional=True)

UNTIMED_QUOTE = Record("StockQuote", (_SYMBOL, _TRADE_VALUE))
STOCK_QUOTE = Record("StockQuote", (_SYMBOL, _TRADE_VALUE, _TRADE_TIME))
PROCESSED_QUOTE = Record(
    "ProcessedQuote",
    (*STOCK_QUOTE.fields, Field("leverage", "leverage", "double", optional=True)),
)
LEVERAGE_PRICE = Record(
    "LeveragePrice", (_SYMBOL, Field("leverage", "leverage", "double"))
)
QUOTES_PER_WINDOW = Record(
    "QuotesPerWindow",
    (
        _SYMBOL,
        Field("startTime", "start_time", "long"),
        Field("endTime", "end_time", "long"),
        Field("count", "quote_count", "long"),
    ),
)

TOPIC_RECORDS = (STOCK_QUOTE, LEVERAGE_PRICE, PROCESSED_QUOTE, QUOTES_PER_WINDOW)

# Default schema IDs. Deployments override them with the IDs from their own schema registry.
UNTIMED_QUOTE_ID = 1
STOCK_QUOTE_ID = 2
PROCESSED_QUOTE_ID = 3
LEVERAGE_PRICE_ID = 4
QUOTES_PER_WINDOW_ID = 5

QUOTE_VERSIONS = {UNTIMED_QUOTE_ID: UNTIMED_QUOTE, STOCK_QUOTE_ID: STOCK_QUOTE}
