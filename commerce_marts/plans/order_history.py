"""Every state of an order that successive full loads showed.

A load replaces the raw orders, so what a report saw a month ago is gone. The history keeps one row
per order and state, with the dates between which loads showed it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.operators.versioned import VersionedTable

STATE_COLUMNS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
HISTORY_COLUMNS = ("order_id", "valid_from", "valid_to", *STATE_COLUMNS)


def merge_load(history: DataFrame | None, load: DataFrame, day: dt.date) -> DataFrame:
    """The history after the full load of ``day``.

    A new order, or one whose times differ from its current version, opens a version; the current
    one then ends on that day. Orders that the load lacks keep theirs. Repeated rows count once, and
    rows without an order id are left out. The same load again changes nothing, and a corrected load
    of the same day replaces what that day opened. Ended versions aren't compared or shuffled."""
    state = lambda: F.struct(*STATE_COLUMNS)
    loaded = load.where("order_id is not null").select("order_id", state().alias("new")).distinct()
    today = F.lit(day)
    if history is None:
        return loaded.select("order_id", today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")
    current = history.where("valid_to is null").select("order_id", "valid_from", state().alias("old"))
    opens = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    version = lambda start, end, times: F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"),
                                                 *(F.col(f"{times}.{c}").alias(c) for c in STATE_COLUMNS))
    old = F.when(F.col("old").isNotNull() & ~(opens & (F.col("valid_from") == today)),
                 version(F.col("valid_from"), F.when(opens, today), "old"))
    new = F.when(opens, version(today, F.lit(None), "new"))
    merged = (current.join(loaded, "order_id", "full")
              .select("order_id", F.explode(F.array_compact(F.array(old, new))).alias("version")).select("order_id", "version.*"))
    return history.where("valid_to is not null").select(*HISTORY_COLUMNS).unionByName(merged)


def take_in_load(store: VersionedTable, load: DataFrame, day: dt.date) -> DataFrame:
    """Merge the full load of ``day`` into the stored history and return it. Loads are taken in by
    date; one older than the latest is refused, as the history couldn't tell where it belongs."""
    history = store.read()
    latest = history and history.agg(F.max("valid_from")).first()[0]
    if latest and day < latest:
        raise ValueError(f"the history already holds the load of {latest}, which is later than {day}")
    store.write(merge_load(history, load, day))
    return store.read()
