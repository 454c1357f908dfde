"""Topic names and durations shared by producers and consumers of the quote service."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Counts use 30-second tumbling windows. A window accepts quotes and stays queryable until stream
# time is 24 hours past the window start.
WINDOW_MS = 30 * SECOND_MS
RETENTION_MS = DAY_MS
GRACE_MS = RETENTION_MS - WINDOW_MS
LOOK_BACK_MINUTES = 300

# The service's topics: two inputs, three routed outputs and two count changelogs.
QUOTES_TOPIC = "stock-quotes-topic"
LEVERAGE_TOPIC = "leverage-prices-topic"
APPL_TOPIC = "appl-stocks-topic"
GOOGL_TOPIC = "googl-stocks-topic"
DEFAULT_TOPIC = "all-other-stocks-topic"
TOTALS_TOPIC = "count-total-by-symbol-topic"
WINDOWS_TOPIC = "count-window-by-symbol-topic"

# Symbols with a dedicated output topic, in match order.
ROUTES = (("APPL", APPL_TOPIC), ("GOOGL", GOOGL_TOPIC))
