"""Bronze and silver ingest: ticker replies, object keys, payload parsing, typing.

Replies and payloads are parsed once into VARIANT values inside the JVM, so
broken JSON turns into a reject reason instead of a failed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.config import QUOTE, ASSETS, WATCHLIST
from tickflow.functions import json as J
from tickflow.functions.numbers import (
    epoch_from_text,
    is_number_text,
    out_of_range,
    price_from_text,
)
from tickflow.functions.symbols import pair_to_asset, pair_to_table
from tickflow.functions.time import utc_date, utc_minute_path

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def ticker_explode(responses: DataFrame) -> DataFrame:
    """One row per element of each reply that is a JSON array.

    ``position`` is the 0-based index and ``ticker`` the element as compact
    JSON text with its keys in their original order. NULL, malformed, empty
    and non-array bodies give no rows. ``from_json`` shortens long unquoted
    numbers, so an element that has any is written out from its parsed value.
    """
    J.accept_repeated_keys(responses.sparkSession)
    items = J.elements(J.parse(F.col("body")))
    texts = F.from_json(F.col("body"), "array<string>")
    zipped = F.arrays_zip(items.alias("v"), texts.alias("t"))
    exploded = responses.select("response_id", "landed_at", F.posexplode(zipped).alias("position", "_e"))
    exact = F.to_json(F.col("_e.v"))
    text = F.when(F.to_json(J.parse(F.col("_e.t"))) == exact, F.col("_e.t")).otherwise(exact)
    return exploded.select("response_id", "landed_at", F.col("position").cast("int"), text.alias("ticker"))


def _ticker_objects(responses: DataFrame) -> DataFrame:
    """Exploded elements that are JSON objects, with their parsed value in ``_v``."""
    exploded = ticker_explode(responses)
    return exploded.withColumn("_v", J.parse(F.col("ticker"))).where(J.is_object(F.col("_v")))


def bronze_key(pair: Column, landed_at: Column) -> Column:
    """``PAIR/yyyy/MM/dd/HHmm.json`` from the landing minute in UTC."""
    return F.concat(pair, F.lit("/"), utc_minute_path(landed_at), F.lit(".json"))


def bronze_keys(responses: DataFrame) -> DataFrame:
    """The object key of every reply element that is an object with a string symbol."""
    objs = _ticker_objects(responses).where(J.is_string(F.col("_v"), "symbol"))
    return objs.select(
        "response_id", "position", bronze_key(J.field_text(F.col("_v"), "symbol"), F.col("landed_at")).alias("object_key")
    )


def in_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly.

    The filter reaches the scan.
    """
    return df.where(F.col(column).isin(list(values)))


def ticker_objects(responses: DataFrame, watchlist: Sequence[str] | None = WATCHLIST) -> DataFrame:
    """Bronze objects from replies: one per element that is an object with a string symbol.

    With a watchlist only its pairs are kept. Columns: response_id, position,
    pair, object_key, landed_at, payload.
    """
    objs = _ticker_objects(responses).where(J.is_string(F.col("_v"), "symbol"))
    objs = objs.withColumn("pair", J.field_text(F.col("_v"), "symbol"))
    if watchlist is not None:
        objs = in_list(objs, "pair", watchlist)
    return objs.select(
        "response_id", "position", "pair", bronze_key(F.col("pair"), F.col("landed_at")).alias("object_key"),
        "landed_at", F.col("ticker").alias("payload"),
    )


def last_write_per_key(objects: DataFrame) -> DataFrame:
    """Per object_key the write that survives: latest landing, then higher response id, then later position.

    A partial max aggregate, so a hot key never gathers its writes in one task.
    """
    winner = F.max(F.struct("landed_at", "response_id", "position", "payload", "pair")).alias("_w")
    return objects.groupBy("object_key").agg(winner).select(
        F.col("_w.pair").alias("pair"), "object_key", F.col("_w.landed_at").alias("landed_at"),
        F.col("_w.payload").alias("payload"),
    )


def bronze_current(log: DataFrame) -> DataFrame:
    """The stored object of every key from a log of writes.

    The latest landing wins, exact repeats are one write, and a remaining tie
    keeps the greater payload.
    """
    winner = F.max(F.struct("landed_at", "payload", "pair")).alias("_w")
    return log.groupBy("object_key").agg(winner).select(
        F.col("_w.pair").alias("pair"), "object_key", F.col("_w.landed_at").alias("landed_at"),
        F.col("_w.payload").alias("payload"),
    )


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Each pair's newest object by landing time; ties go to the smallest key, then the greater payload.

    Two partial aggregates instead of a window, so a pair holding a large share
    of all objects is reduced on the map side.
    """
    per_key = log.groupBy("pair", "landed_at", "object_key").agg(F.max("payload").alias("payload"))
    order = F.struct(
        (-F.unix_micros("landed_at")).alias("k1"), F.col("object_key").alias("k2"),
        F.col("landed_at").alias("landed_at"), F.col("payload").alias("payload"),
    )
    return per_key.groupBy("pair").agg(F.min(order).alias("_w")).select(
        "pair", F.col("_w.k2").alias("object_key"), F.col("_w.landed_at").alias("landed_at"),
        F.col("_w.payload").alias("payload"),
    )


def watchlist_filter(objects: DataFrame, watchlist: Sequence[str] = WATCHLIST) -> DataFrame:
    """Objects whose pair is on the watchlist, compared exactly."""
    return in_list(objects, "pair", watchlist).select("pair", "object_key", "landed_at", "payload")


def json_decode(objects: DataFrame) -> DataFrame:
    """The four loader fields of each payload as text, and whether it parsed as an object."""
    J.accept_repeated_keys(objects.sparkSession)
    v = J.parse(F.col("payload"))
    ok = J.is_object(v)

    def pick(key: str) -> Column:
        return F.when(ok, J.field_text(v, key))

    return objects.select(
        "object_key", "landed_at", pick("symbol").alias("symbol"), pick("lastPrice").alias("last_price"),
        pick("volume").alias("volume"), pick("closeTime").alias("close_time"), ok.alias("parsed"),
    )


def _number_field(v: Column, key: str) -> tuple[Column, Column]:
    """(text, is a well-formed number) of a field that must be a number or numeric text."""
    t = J.json_type(J.field(v, key))
    text = J.field_text(v, key)
    numeric_json = t.startswith("DECIMAL") | t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")
    good = F.coalesce((t == "STRING") | numeric_json, F.lit(False)) & is_number_text(text)
    return text, good


def tick_project(objects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parses every payload into typed tick fields with a reject reason.

    ``reason`` is NULL for accepted rows, otherwise the first of ``not_json``,
    ``missing_field``, ``bad_number`` and ``out_of_range``. Rejected rows carry
    NULL tick fields. Columns named in ``keep`` are passed through first.
    """
    J.accept_repeated_keys(objects.sparkSession)
    v = J.parse(F.col("payload"))
    price_text, price_ok = _number_field(v, "lastPrice")
    vol_text, vol_ok = _number_field(v, "volume")
    ct = J.json_type(J.field(v, "closeTime"))
    ct_text = J.field_text(v, "closeTime")
    close_ok = F.coalesce(
        ct.isin(*_INT_TYPES) | (ct == "VOID") | ((ct == "STRING") & ct_text.rlike(r"^[0-9]+$")), F.lit(False)
    )
    missing = ~(
        J.is_string(v, "symbol") & J.has_key(v, "lastPrice") & J.has_key(v, "volume") & J.has_key(v, "closeTime")
    )
    reason = (
        F.when(~J.is_object(v), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~(price_ok & vol_ok & close_ok), F.lit("bad_number"))
        .when(out_of_range(price_text) | out_of_range(vol_text), F.lit("out_of_range"))
    )
    accepted = reason.isNull()
    event_time = F.when(ct.isin(*_INT_TYPES), ct_text.cast("long")).otherwise(epoch_from_text(ct_text))
    return objects.select(
        *keep, "object_key", "landed_at",
        F.when(accepted, J.field_text(v, "symbol")).alias("symbol"),
        F.when(accepted, price_from_text(price_text)).alias("price"),
        F.when(accepted, price_from_text(vol_text)).alias("volume"),
        F.when(accepted, event_time).alias("event_time"),
        reason.alias("reason"),
    )


def validate_objects(objects: DataFrame, assets: Sequence[str] = ASSETS, keep: Sequence[str] = ()) -> DataFrame:
    """tick_project plus the asset check of the loader.

    The payload's symbol with every ``USDT`` removed, upper-cased, must be one
    of ``assets``; otherwise the object is rejected as ``unknown_symbol``.
    Keeps ``pair`` and the columns in ``keep``, and returns ``symbol`` as the asset.
    """
    p = tick_project(objects, keep=("pair", *keep))
    asset = pair_to_asset(F.col("symbol"))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        ~asset.isin(list(assets)), F.lit("unknown_symbol")
    )
    return p.select(
        "pair", *keep, "object_key", "landed_at", F.when(reason.isNull(), asset).alias("symbol"),
        F.when(reason.isNull(), F.col("price")).alias("price"),
        F.when(reason.isNull(), F.col("volume")).alias("volume"),
        F.when(reason.isNull(), F.col("event_time")).alias("event_time"),
        reason.alias("reason"),
    )


def numeric_cast(responses: DataFrame) -> DataFrame:
    """lastPrice of every reply element that is an object, as DECIMAL(18,8) and as DOUBLE."""
    objs = _ticker_objects(responses)
    text, ok = _number_field(F.col("_v"), "lastPrice")
    price = F.when(ok, price_from_text(text))
    return objs.select(
        "response_id", "position", price.alias("last_price"), price.cast("double").alias("last_price_double")
    )


def json_encode(ticks: DataFrame) -> DataFrame:
    """Each tick as a JSON object; decimals keep all eight places, times are ISO-8601."""
    # Load times keep all six fractional digits; the default format stops at milliseconds.
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    record = F.struct("id", "symbol", "price", "volume", "event_time", "loaded_at")
    return ticks.select("id", F.to_json(record, options).alias("json"))


def wide_watchlist(pairs: DataFrame, first: Sequence[str] = WATCHLIST, quote: str = QUOTE) -> DataFrame:
    """One row with ``pairs``: ``first``, then every other pair that trades in the quote currency, in order."""
    trading = pairs.where((F.col("quote_asset") == quote) & (F.col("status") == "TRADING"))
    known = F.array(*map(F.lit, first))
    return trading.agg(F.array_distinct(F.concat(known, F.array_sort(F.collect_set("pair")))).alias("pairs"))


def watchlist_json(watchlist: DataFrame) -> DataFrame:
    """The watchlist (``pairs``) as the compact JSON array that a ticker request takes, with its length."""
    return watchlist.select(F.size("pairs").cast("long").alias("n_pairs"), F.to_json("pairs").alias("symbols"))


def pair_assets(pairs: DataFrame) -> DataFrame:
    """Each exchange pair with its asset and the older per-asset table name."""
    return pairs.select("pair", pair_to_asset(F.col("pair")).alias("asset"), pair_to_table(F.col("pair")).alias("table_name"))


def landed_date(landed_at: Column) -> Column:
    return utc_date(landed_at)


_WATCH = ", ".join(f"'{p}'" for p in WATCHLIST)

TICKER_EXPLODE_SQL = """
WITH r AS (
  SELECT response_id, landed_at, CAST(body AS JSON) AS j FROM ticker_responses
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
)
SELECT response_id, landed_at, CAST(u.i - 1 AS INTEGER) AS position, CAST(j -> (u.i - 1) AS VARCHAR) AS ticker
FROM r, LATERAL (SELECT unnest(range(1, CAST(json_array_length(j) AS BIGINT) + 1)) AS i) u
"""

BRONZE_KEY_SQL = f"""
SELECT response_id, position,
       (ticker ->> 'symbol') || '/' || strftime(landed_at, '%Y/%m/%d/%H%M') || '.json' AS object_key
FROM ({TICKER_EXPLODE_SQL})
WHERE json_type(CAST(ticker AS JSON)) = 'OBJECT' AND json_type(CAST(ticker AS JSON), '$.symbol') = 'VARCHAR'
"""

BRONZE_SCAN_SQL = """
SELECT pair, object_key, landed_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, payload DESC) AS rn
  FROM landed_objects
) WHERE rn = 1
"""

LATEST_SNAPSHOT_SQL = """
SELECT pair, object_key, landed_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY landed_at DESC, object_key ASC, payload DESC) AS rn
  FROM landed_objects
) WHERE rn = 1
"""

WATCHLIST_FILTER_SQL = f"SELECT pair, object_key, landed_at, payload FROM landed_objects WHERE pair IN ({_WATCH})"

PAIR_TO_ASSET_SQL = """
SELECT pair, upper(replace(pair, 'USDT', '')) AS asset, 'prices_' || lower(replace(pair, 'USDT', '')) AS table_name
FROM pairs
"""


def tick_defaults(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per-symbol serial ids for a new batch, continuing each symbol's stored sequence.

    Batch rows are numbered 1, 2, ... per symbol (NULL symbol as one group)
    in (loaded_at, id) order, without sending a busy symbol through one task
    (see :func:`tickflow.operators.ranking.number_rows`); ``new_id`` adds the
    symbol's greatest stored id, a one-row-per-symbol table.
    """
    from tickflow.operators.ranking import number_rows

    base = stored.groupBy("symbol").agg(F.max("id").alias("_base")).withColumnRenamed("symbol", "_bs")
    numbered = number_rows(batch.select("id", "symbol", "loaded_at"), [F.col("loaded_at"), F.col("id")], by=["symbol"], name="_n")
    joined = numbered.join(base, numbered["symbol"].eqNullSafe(base["_bs"]), "left")
    return joined.select("id", "symbol", (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n")).alias("new_id"), "loaded_at")

TICK_DEFAULTS_SQL = """
WITH s AS (SELECT symbol, max(id) AS base FROM ticks WHERE loaded_at < TIMESTAMP '2026-02-16 00:00:00' GROUP BY symbol),
b AS (SELECT id, symbol, loaded_at,
             row_number() OVER (PARTITION BY symbol ORDER BY loaded_at, id) AS n
      FROM ticks WHERE loaded_at >= TIMESTAMP '2026-02-16 00:00:00')
SELECT b.id, b.symbol, coalesce(s.base, 0) + b.n AS new_id, b.loaded_at
FROM b LEFT JOIN s ON b.symbol IS NOT DISTINCT FROM s.symbol
"""

_OBJECTS = f"""
SELECT response_id, position, landed_at, ticker, ticker ->> 'symbol' AS pair
FROM ({TICKER_EXPLODE_SQL})
WHERE json_type(CAST(ticker AS JSON)) = 'OBJECT' AND json_type(CAST(ticker AS JSON), '$.symbol') = 'VARCHAR'
"""


def _landed_sql(where: str) -> str:
    return f"""
SELECT pair, object_key, landed_at, payload FROM (
  SELECT pair, pair || '/' || strftime(landed_at, '%Y/%m/%d/%H%M') || '.json' AS object_key, landed_at,
         ticker AS payload,
         row_number() OVER (PARTITION BY pair || '/' || strftime(landed_at, '%Y/%m/%d/%H%M') || '.json'
                            ORDER BY landed_at DESC, response_id DESC, position DESC) AS rn
  FROM ({_OBJECTS}) {where}
) WHERE rn = 1
"""


BRONZE_WRITE_SQL = _landed_sql("")
LAND_TICKER_RESPONSES_SQL = _landed_sql(f"WHERE pair IN ({_WATCH})")


WATCHLIST_JSON_SQL = f"""
WITH w AS (SELECT DISTINCT pair FROM pairs WHERE quote_asset = '{QUOTE}' AND status = 'TRADING' AND pair NOT IN ({_WATCH}))
SELECT {len(WATCHLIST)} + count(*) AS n_pairs,
  '[' || '{",".join(f'"{p}"' for p in WATCHLIST)}' || coalesce(string_agg(',"' || pair || '"', '' ORDER BY pair), '') || ']' AS symbols
FROM w
"""
