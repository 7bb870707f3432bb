"""Defaults of the price pipeline, each overridable by argument."""

from collections.abc import Sequence

# The eight exchange pairs the pipeline watches, all quoted in USDT.
WATCHLIST = (
    "BTCUSDT",
    "ETHUSDT",
    "SOLUSDT",
    "BNBUSDT",
    "ADAUSDT",
    "DOGEUSDT",
    "XRPUSDT",
    "DOTUSDT",
)

QUOTE = "USDT"


def assets_of(watchlist: Sequence[str]) -> tuple[str, ...]:
    """The assets of a watchlist: each pair with its quote currency removed, in upper case."""
    return tuple(pair.replace(QUOTE, "").upper() for pair in watchlist)


ASSETS = assets_of(WATCHLIST)

TABLE_PREFIX = "prices_"

# Rows in the moving-average frame: the row itself and nine before it.
MOVING_AVG_ROWS = 10
# Event time re-read before the high-water mark on an incremental refresh.
LOOKBACK_SECONDS = 30 * 60
# A rise of this many percent or more raises an alert.
JUMP_THRESHOLD = 5.0
# Gold rows skipped below the newest one to find the alert baseline.
BASELINE_OFFSET = 1
# Rows shown under the dashboard chart.
LAST_N = 10
# Polling cadence of the ingest cycle.
CYCLE_SECONDS = 5 * 60
# Width of the time buckets that split one symbol's series across tasks.
BUCKET_SECONDS = 7 * 24 * 3600
# Days that silver keeps ticks for in the daily retention cycle.
KEEP_DAYS = 3
