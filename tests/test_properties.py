"""Properties over many generated rows: column functions equal their plain definitions, and
models keep their input rows."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions.keys import NULL_MARKER, surrogate_key
from commerce_marts.functions.privacy import hash_pii
from commerce_marts.functions.text import WHITESPACE, fold_accents, trim_text
from commerce_marts.plans import staging
from commerce_marts.sources.tables import read_table

# Letters with and without accents, marks, whitespace of every kind, and other symbols.
ALPHABET = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-,.'/º£ßłŁ"
            "áàâãäåçéèêëíìîïñóòôõöúùûüýÿÁÀÂÃÄÇÉÈÊÍÓÔÕÚÜÑ" + "̧́̃" + WHITESPACE)


def _strings(n: int, seed: int = 5) -> list[str | None]:
    rnd = random.Random(seed)
    out: list[str | None] = [None, "", " ", "\t\n"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 24))))
    return out


def _py_trim(s):
    return None if s is None else s.strip(WHITESPACE)


def _py_fold(s):
    if s is None:
        return None
    nfd = unicodedata.normalize("NFD", _py_trim(s))
    return "".join(ch for ch in nfd if not unicodedata.category(ch).startswith("M")).lower()


def test_text_functions_equal_their_definitions(spark):
    values = _strings(3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", trim_text(F.col("v")).alias("t"), fold_accents(F.col("v")).alias("f"),
                    hash_pii(F.col("v")).alias("h")).collect()
    for r in got:
        v = values[r.i]
        assert r.t == _py_trim(v), repr(v)
        assert r.f == _py_fold(v), repr(v)
        assert r.h == (None if v is None else hashlib.sha256(v.encode("utf-8")).hexdigest())


def test_surrogate_keys_equal_md5_of_joined_parts(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([None, "o1", "x-y", "ção"]), rnd.choice([None, 0, 1, 12, -3]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "a string, b bigint")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    for (a, b), key in zip(rows, got):
        text = "-".join(NULL_MARKER if x is None else str(x) for x in (a, b))
        assert key == hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("model", list(staging.MODELS))
def test_staging_models_keep_every_row(spark, data_root, model):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    table, _ = staging.MODELS[model]
    assert staging.staged(spark, base, model).count() == read_table(spark, base, table).count()
