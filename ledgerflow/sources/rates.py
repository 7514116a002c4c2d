"""Exchange rates from stored answers of a daily quote service.

Each stored answer is an HTTP status and a body. A good body is a JSON array
of quote objects; the rate is the ``bid`` of its last element. The table of
answers has a fixed size (a few thousand rows) whatever the ledger volume, so
these jobs are small; they still run as plain DataFrame expressions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.amounts import RATE_TYPE, strip_white_space

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Reasons an answer cannot give a rate, in the order they are tested.
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
NOT_ARRAY = "not_array"
EMPTY_ARRAY = "empty_array"
MISSING_BID = "missing_bid"
BAD_BID = "bad_bid"

# The quote the pipeline converts with: dollars to reais on the budget's conversion day.
DEFAULT_PAIR = "USD-BRL"
DEFAULT_QUOTE_DATE = dt.date(2022, 6, 22)


def classify_responses(responses: DataFrame, field: str = "bid") -> DataFrame:
    """Add ``rate`` (decimal(12,6) or null) and ``reason`` (null when usable)."""
    body = F.try_parse_json("payload")
    quotes = F.try_variant_get(body, "$", "array<variant>")
    last = F.try_element_at(quotes, F.lit(-1))
    raw_bid = F.try_variant_get(last, f"$.{field}", "string")
    # The service quotes prices as JSON text; a JSON number is not its format.
    is_text = F.schema_of_variant(F.try_variant_get(last, f"$.{field}", "variant")) == "STRING"
    bid = strip_white_space(raw_bid)
    value = F.when(bid.rlike(DECIMAL_TEXT), F.round(bid.try_cast(DecimalType(38, 18)), 6).try_cast(RATE_TYPE))
    reason = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(body.isNull(), F.lit(INVALID_JSON))
        .when(quotes.isNull(), F.lit(NOT_ARRAY))
        .when(F.size(quotes) == 0, F.lit(EMPTY_ARRAY))
        .when(bid.isNull() | (bid == ""), F.lit(MISSING_BID))
        .when(value.isNull() | ~is_text, F.lit(BAD_BID))
    )
    return responses.withColumn("reason", reason).withColumn(
        "rate", F.when(F.col("reason").isNull(), value)
    )


def rate_table(responses: DataFrame, field: str = "bid") -> DataFrame:
    """One rate per (pair, quote_date) from the latest usable answer.

    Columns: pair, quote_date, rate decimal(12,6), response_id. The latest
    answer is the one fetched last, ties going to the larger response_id.
    """
    usable = classify_responses(responses, field).where(F.col("reason").isNull())
    latest = F.max(F.struct("fetched_at", "response_id", "rate")).alias("latest")
    return (
        usable.groupBy("pair", "quote_date")
        .agg(latest)
        .select("pair", "quote_date", "latest.rate", "latest.response_id")
    )


# Quote fields an answer carries that could serve as the day's rate.
QUOTE_FIELDS = ("bid", "ask", "high", "low")


def decimal_field(quote, field: str):
    """A text field of a quote object as ``decimal(12,6)``, null when missing or not a decimal number."""
    text = strip_white_space(F.try_variant_get(quote, f"$.{field}", "string"))
    return F.when(text.rlike(DECIMAL_TEXT), F.round(text.try_cast(DecimalType(38, 18)), 6).try_cast(RATE_TYPE))


def quote_fields(responses: DataFrame, fields: tuple[str, ...] = QUOTE_FIELDS, rate_field: str = "bid") -> DataFrame:
    """For each rate of :func:`rate_table`, the quote fields of the answer it was taken from.

    Columns: pair, quote_date, response_id, one decimal(12,6) column per field
    (null when the answer lacks it or it is not a number) and ``spread``,
    the largest minus the smallest of the fields present.
    """
    chosen = rate_table(responses, rate_field).select("pair", "quote_date", "response_id")
    last = F.try_element_at(F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>"), F.lit(-1))
    values = responses.select("response_id", *[decimal_field(last, f).alias(f) for f in fields])
    present = [F.col(f) for f in fields]
    spread = (F.greatest(*present) - F.least(*present)).cast(RATE_TYPE)
    return chosen.join(values, "response_id").select(
        "pair", "quote_date", "response_id", *fields, spread.alias("spread")
    )


def response_issues(responses: DataFrame) -> DataFrame:
    """Every answer that cannot give a rate, with the first reason that applies."""
    return (
        classify_responses(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "pair", "quote_date", "reason")
    )


def rate_gaps(responses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pairs and days of the calendar ``[first, last]`` without a usable answer.

    attempts counts the stored answers of the day, last_status is the status
    of the latest one. The calendar has one row per pair and day, which is
    bounded by the calendar span and the handful of pairs.
    """
    calendar = (
        responses.select("pair")
        .distinct()
        .select("pair", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("quote_date"))
    )
    asked = responses.groupBy("pair", "quote_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "http_status")).alias("latest"),
    )
    rated = rate_table(responses).select("pair", "quote_date")
    return (
        calendar.join(rated, ["pair", "quote_date"], "left_anti")
        .join(asked, ["pair", "quote_date"], "left")
        .select(
            "pair",
            "quote_date",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("latest.http_status").alias("last_status"),
        )
    )


class MissingRateError(LookupError):
    """No usable rate for the requested pair and day."""


def resolve_rate(rates: DataFrame, pair: str = DEFAULT_PAIR, day: dt.date = DEFAULT_QUOTE_DATE) -> Decimal:
    """The one rate of ``pair`` on ``day``; raises :class:`MissingRateError` if there is none.

    The rate table has at most one row per key, so this reads a single row.
    """
    row = rates.where((F.col("pair") == pair) & (F.col("quote_date") == F.lit(day))).select("rate").take(2)
    values = [r["rate"] for r in row if r["rate"] is not None]
    if len(values) != 1:
        raise MissingRateError(f"no usable {pair} rate for {day}")
    return values[0]

