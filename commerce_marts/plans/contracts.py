"""Comparing a model's schema with its declared contract, and refusing a model that breaks it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class ContractViolation(ValueError):
    """A contract-enforced model does not match its declared schema."""


def check_contract(df: DataFrame, contract: T.StructType, model_name: str = "") -> list[tuple]:
    """Compare a schema with its contract, ignoring column order. Returns rows of
    (model, column, expected type, actual type, status); status is ok, missing, extra or
    mistyped. Only schema metadata is inspected, no data."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in contract.fields}
    rows = []
    for name, dtype in expected.items():
        if name not in actual:
            rows.append((model_name, name, dtype.simpleString(), None, "missing"))
        else:
            status = "ok" if actual[name] == dtype else "mistyped"
            rows.append((model_name, name, dtype.simpleString(), actual[name].simpleString(),
                         status))
    for name, dtype in actual.items():
        if name not in expected:
            rows.append((model_name, name, None, dtype.simpleString(), "extra"))
    return rows


def enforce_contract(df: DataFrame, contract: T.StructType, model_name: str) -> DataFrame:
    """Return ``df`` as it is, or raise ``ContractViolation`` with every differing column."""
    bad = [r for r in check_contract(df, contract, model_name) if r[4] != "ok"]
    if bad:
        raise ContractViolation(f"{model_name}: " + "; ".join(f"{r[1]} {r[4]}" for r in bad))
    return df
