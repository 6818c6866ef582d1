"""Column functions on literal edge-case rows."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions.casts import cast_int, cast_zip, cents
from commerce_marts.functions.keys import surrogate_key
from commerce_marts.functions.privacy import (city_level_address, format_address,
                                              generalize_address, hash_pii, mask_constant)
from commerce_marts.functions.text import (fill_default, flatten_newlines, fold_accents,
                                           lower_trimmed, sentinel_to_null, trim_text)
from commerce_marts.functions.time import utc_date, utc_hour, utc_month


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_email_is_trimmed_lowered_and_hashed(spark):
    # Made-up address for the test.
    email = "\t Ana@Example.COM "
    assert one(spark, lower_trimmed, email) == "ana@example.com"
    assert one(spark, lambda c: hash_pii(lower_trimmed(c)), email) == (
        "8e43ca37701228e74983efdbd0cff5c16b3b1e5d4e29a7c05626d4d25a018e11")


def test_null_email_and_name(spark):
    assert one(spark, hash_pii, None) is None
    assert one(spark, lambda c: mask_constant(), None) == "*****"


@pytest.mark.parametrize("raw,expected", [
    ("  x y 　\n", "x y"), (" \t", ""), ("a​b", "a​b"), (None, None)])
def test_trim_uses_unicode_whitespace(spark, raw, expected):
    assert one(spark, trim_text, raw) == expected


def test_surrogate_key(spark):
    df = spark.createDataFrame([("o1", 1), ("o1", None)], "a string, b bigint")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys == ["d6deb0c4ae1b1259b4e11dd05bf8d397", "7e4018e939159a50148519fa0b18a3a8"]


@pytest.mark.parametrize("raw,expected", [
    ("São Paulo", "sao paulo"),
    (unicodedata.normalize("NFD", "São Paulo"), "sao paulo"),
    ("Łódź", "łodz"), ("4º centenário", "4º centenario"), ("Straße", "straße"),
    (" BRASÍLIA\t", "brasilia"), ("sã£o", "sa£o"), ("Mogi-Guaçu", "mogi-guacu"), (None, None)])
def test_fold_accents(spark, raw, expected):
    assert one(spark, fold_accents, raw) == expected


def test_fold_matches_python_nfd_on_latin_letters(spark):
    letters = [chr(c) for c in range(0xC0, 0x250) if unicodedata.category(chr(c)).startswith("L")]
    text = "".join(letters)
    expected = "".join(ch for ch in unicodedata.normalize("NFD", text)
                       if not unicodedata.category(ch).startswith("M")).lower()
    assert one(spark, fold_accents, text) == expected


@pytest.mark.parametrize("raw,expected", [("NaN", None), ("nan", "nan"), (" NaN", " NaN"),
                                          ("", "")])
def test_sentinel(spark, raw, expected):
    assert one(spark, sentinel_to_null, raw) == expected


def test_newlines_and_defaults(spark):
    assert one(spark, flatten_newlines, "a\r\nb\nc") == "a\r b c"
    assert one(spark, fill_default, None) == "unknown"
    assert one(spark, fill_default, "") == ""


def test_casts(spark):
    assert one(spark, cast_zip, 1037, "bigint") == "1037"
    assert one(spark, lambda c: cast_zip(c, pad=True), 1037, "bigint") == "01037"
    assert one(spark, cast_int, 2.5, "double") == 3
    assert one(spark, cast_int, -2.5, "double") == -3
    assert str(one(spark, cents, 0.125, "double")) == "0.13"


ADDRESS = "Rua A, 12, Niterói - RJ, 24020 (Lat: -22.90000, Lng: -43.10000)"


@pytest.mark.parametrize("raw,expected", [
    (ADDRESS, "12, Niterói - RJ, 24020 (Lat: -22.90000, Lng: -43.10000)"),
    ("abc", None), ("abc,", ""), ("Rua B, 5\nsegunda linha, x", "5"), (None, None)])
def test_generalize_address(spark, raw, expected):
    assert one(spark, generalize_address, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    (ADDRESS, "Niterói - RJ, 24020"), ("Rua C, Recife - PE, 50000", "Recife - PE, 50000"),
    ("Recife - PE, 50000", None), ("abc", None), (None, None)])
def test_city_level_address(spark, raw, expected):
    assert one(spark, city_level_address, raw) == expected


def test_format_address(spark):
    df = spark.createDataFrame(
        [("Rua A, 1", "recife", "PE", 50000, -8.05, -34.9), ("Rua A, 1", "recife", "PE", 50000, -8.05, None),
         ("Rua A, 1", None, "PE", 50000, None, None)],
        "s string, c string, st string, z bigint, lat double, lng double")
    out = [r[0] for r in df.select(format_address(*[F.col(c) for c in df.columns])).collect()]
    assert out == ["Rua A, 1, recife - PE, 50000 (Lat: -8.05000, Lng: -34.90000)",
                   "Rua A, 1, recife - PE, 50000", None]


def test_utc_calendar_ignores_session_zone(spark):
    import datetime as dt
    ts = dt.datetime(2018, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(utc_date(F.col("t")).alias("d"), utc_month(F.col("t")).alias("m"),
                        F.unix_seconds(utc_hour(F.col("t"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2018, 3, 31)
    assert row["m"] == dt.date(2018, 3, 1)
    assert row["h"] == int(dt.datetime(2018, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp())


def test_case_normalisation_and_strict_generalisation(spark):
    from commerce_marts.functions.text import normalize_case
    assert one(spark, lambda c: normalize_case(c, upper=True), " sp\t") == "SP"
    assert one(spark, normalize_case, " A@B.COM ") == "a@b.com"
    assert one(spark, lambda c: generalize_address(c, strict=True), ADDRESS) == "Niterói - RJ, 24020"


@pytest.mark.parametrize("raw,expected", [
    ("São Paulo", "sao paulo"), ("Ἀθῆναι", "αθηναι"), ("한", unicodedata.normalize("NFD", "한")),
    (None, None)])
def test_fold_accents_in_any_script(spark, raw, expected):
    assert one(spark, fold_accents, raw) == expected


def test_fold_accents_equals_full_decomposition(spark):
    known = [c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    texts = ["x" + "".join(known[k:k + 50]) + "x" for k in range(0, len(known), 50)]
    plain = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.lower("t").alias("expected"), fold_accents(F.col("t")).alias("got"))
    strip = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
    expected = spark.createDataFrame([(t, strip(t)) for t in texts], "t string, s string").select("t", F.lower("s").alias("s"))
    assert plain.join(expected, "t").where("got != s").count() == 0
