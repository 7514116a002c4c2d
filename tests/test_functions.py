"""Value tables for the column functions: amounts, labels, means and quote answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.amounts import (
    UNICODE_WHITE_SPACE,
    amount_status,
    convert,
    exact_mean,
    parse_amount,
    strip_white_space,
)
from ledgerflow.functions.labels import fold_text, has_replacement_character, split_label
from ledgerflow.sources.rates import classify_responses, rate_table

# (text, status, dollars) for Brazilian-format amount text.
AMOUNTS = [
    (" 1.234,56 ", "valid", Decimal("1234.56")),
    ("1.000", "valid", Decimal("1000")),
    ("12.5", "valid", Decimal("125")),  # every dot is a thousands mark
    ("-350,00", "valid", Decimal("-350")),
    ("0,00", "valid", Decimal("0")),
    ("\t10,5\t", "valid", Decimal("10.5")),
    (" 7,25　", "valid", Decimal("7.25")),
    ("1.234.567.890,123456", "valid", Decimal("1234567890.123456")),
    ("1,234.56", "valid", Decimal("1.23456")),  # US format: comma becomes the decimal mark
    ("", "null", None),
    ("   ", "null", None),
    (None, "null", None),
    ("NA", "invalid", None),
    ("-", "invalid", None),
    ("R$ 1.234,00", "invalid", None),
    ("(350,00)", "invalid", None),
    ("+5", "invalid", None),
    ("5,", "invalid", None),
    (",5", "invalid", None),
    ("1 000,00", "invalid", None),
    ("1e5", "invalid", None),
    ("​5", "invalid", None),  # zero-width space is not white space
]


def test_amount_parsing_table(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AMOUNTS], "t string")
    got = df.select("t", amount_status(F.col("t")).alias("s"), parse_amount(F.col("t")).alias("v")).collect()
    for (text, status, value), row in zip(AMOUNTS, got):
        assert row.t == text
        assert (row.s, row.v) == (status, value), text


def test_strip_matches_unicode_white_space(spark):
    rows = [(chr(c),) for c in range(0, 0x3001)]
    df = spark.createDataFrame(rows, "c string")
    regex_space = {r.c for r in df.where(F.col("c").rlike(r"(?U)^\s$")).collect()}
    assert regex_space == set(UNICODE_WHITE_SPACE)
    sample = spark.createDataFrame([("  x y ",), ("\x1cz\x1c",)], "t string")
    assert [r[0] for r in sample.select(strip_white_space(F.col("t"))).collect()] == ["x y", "\x1cz\x1c"]


def test_conversion_rounds_half_away_from_zero(spark):
    rows = [("1.005", "1.000000", "1.01"), ("-1.005", "1.000000", "-1.01"), ("100.00", "4.710900", "471.09"),
            ("0.001", "4.710900", "0.00"), ("12345678.123456", "5.194500", "64129625.01")]
    df = spark.createDataFrame(rows, "a string, r string, want string")
    got = df.select(convert(F.col("a").cast("decimal(25,6)"), F.col("r").cast("decimal(12,6)")).alias("c"), "want")
    for row in got.collect():
        assert row.c == Decimal(row.want)
    assert dict(got.dtypes)["c"] == "decimal(18,2)"


def test_conversion_overflow_is_null(spark):
    df = spark.createDataFrame([("9999999999999999999.000000",)], "a string")
    assert df.select(convert(F.col("a").cast("decimal(25,6)"), "5.0")).first()[0] is None


LABELS = [
    ("001 - TESOURO", "001", "TESOURO"),
    ("005 - TESOURO - CREDITO POR SUPERAVIT FINANCEIRO", "005", "TESOURO - CREDITO POR SUPERAVIT FINANCEIRO"),
    ("SEM SEPARADOR", "SEM SEPARADOR", None),
    (None, None, None),
    (" 002 - RECURSOS  PROPRIOS", " 002", "RECURSOS  PROPRIOS"),
    ("003 -SEM ESPACO", "003 -SEM ESPACO", None),
    ("004 - ", "004", ""),
    ("", "", None),
]


def test_label_split_table(spark):
    df = spark.createDataFrame([(label,) for label, _, _ in LABELS], "l string")
    code, name = split_label(F.col("l"))
    got = df.select(code, name).collect()
    assert [tuple(r) for r in got] == [(c, n) for _, c, n in LABELS]


def test_label_split_with_regex_characters_in_separator(spark):
    df = spark.createDataFrame([("a.|b.|c",)], "l string")
    code, name = split_label(F.col("l"), ".|")
    assert tuple(df.select(code, name).first()) == ("a", "b.|c")


def test_exact_mean_rounds_once(spark):
    # (sum of cents as decimal, count, mean)
    rows = [("0.01", 2, "0.01"), ("-0.01", 2, "-0.01"), ("0.01", 3, "0.00"), ("10.00", 4, "2.50"),
            ("0.05", 10, "0.01"), ("0.04", 10, "0.00"), ("12345678901234567890.99", 7, "1763668414462081127.28"),
            (None, 0, None), ("0.00", 0, None)]
    df = spark.createDataFrame(rows, "s string, n long, want string")
    got = df.select(exact_mean(F.col("s").cast("decimal(28,2)"), F.col("n")).alias("m"), "want").collect()
    for row in got:
        assert row.m == (None if row.want is None else Decimal(row.want))


def test_replacement_character_and_folding(spark):
    df = spark.createDataFrame([("REC�ITA",), ("RECEITA",), (None,)], "t string")
    assert [r[0] for r in df.select(has_replacement_character(F.col("t"))).collect()] == [True, False, None]
    assert fold_text("  Educação  Básica ") == "EDUCACAO BASICA"
    assert fold_text("ＦＵＮＤＯ") == "FUNDO"
    assert fold_text(None) is None


def _answer(*bids: str) -> str:
    """A quote-service body: a JSON array with one quote object per ``bid`` JSON value."""
    quotes = [f'{{"code":"USD","codein":"BRL","bid":{bid},"ask":"5.20"}}' for bid in bids]
    return "[" + ", ".join(quotes) + "]"


# Made-up answers of the quote service, one per failure mode.
ANSWERS = [
    (1, "USD-BRL", 200, _answer('"5.1945"'), None, Decimal("5.194500")),
    (2, "USD-BRL", 200, _answer('"1.0"', '" 4.7109 "'), None, Decimal("4.710900")),
    (3, "USD-BRL", 200, _answer('"4.12345678"'), None, Decimal("4.123457")),
    (4, "USD-BRL", 200, "[]", "empty_array", None),
    (5, "USD-BRL", 200, '[{"code":"USD","bid":', "invalid_json", None),
    (6, "USD-BRL", 404, '{"status":404,"code":"CoinNotExists","message":"moeda nao encontrada"}', "http_error", None),
    (7, "USD-BRL", 200, '{"status":200,"message":"ok"}', "not_array", None),
    (8, "USD-BRL", 200, _answer("null"), "missing_bid", None),
    (9, "USD-BRL", 200, _answer('""'), "missing_bid", None),
    (10, "USD-BRL", 200, _answer('"abc"'), "bad_bid", None),
    (11, "USD-BRL", 200, _answer('"5,19"'), "bad_bid", None),
    (12, "USD-BRL", 500, _answer('"5.0"'), "http_error", None),
    (13, "USD-BRL", 200, _answer("5.1945"), "bad_bid", None),
]


def test_quote_answer_classification(spark):
    fetched = dt.datetime(2022, 6, 22, 12, tzinfo=dt.timezone.utc)
    rows = [(i, pair, dt.date(2022, 6, 22), fetched, status, body) for i, pair, status, body, _, _ in ANSWERS]
    df = spark.createDataFrame(
        rows, "response_id long, pair string, quote_date date, fetched_at timestamp, http_status int, payload string"
    )
    got = {r.response_id: (r.reason, r.rate) for r in classify_responses(df).collect()}
    for i, _, _, _, reason, rate in ANSWERS:
        assert got[i] == (reason, rate), i


def test_rate_table_takes_latest_usable_answer(spark):
    t0 = dt.datetime(2022, 6, 22, 10, tzinfo=dt.timezone.utc)
    rows = [
        (1, "USD-BRL", dt.date(2022, 6, 22), t0, 200, _answer('"5.0"')),
        (2, "USD-BRL", dt.date(2022, 6, 22), t0 + dt.timedelta(hours=1), 200, _answer('"5.1"')),
        (3, "USD-BRL", dt.date(2022, 6, 22), t0 + dt.timedelta(hours=1), 200, _answer('"5.2"')),
        (4, "USD-BRL", dt.date(2022, 6, 22), t0 + dt.timedelta(hours=2), 503, "Service Unavailable"),
        (5, "usd-brl", dt.date(2022, 6, 22), t0, 200, _answer('"9.9"')),
        (6, "EUR-BRL", dt.date(2022, 6, 23), t0, 200, "[]"),
    ]
    df = spark.createDataFrame(
        rows, "response_id long, pair string, quote_date date, fetched_at timestamp, http_status int, payload string"
    )
    got = sorted(tuple(r) for r in rate_table(df).collect())
    assert got == [
        ("USD-BRL", dt.date(2022, 6, 22), Decimal("5.200000"), 3),
        ("usd-brl", dt.date(2022, 6, 22), Decimal("9.900000"), 5),
    ]
