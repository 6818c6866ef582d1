"""Customer models: pseudonymisation, geo enrichment and stand-in PII."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from commerce_marts.plans import customers, geo
from commerce_marts.sources.tables import read_table


def test_anonymized_mart_holds_no_clear_pii(spark, medium):
    assert customers.pii_leak_scan(spark, medium).count() == 0
    mart = customers.anonymized_customers(customers.int_customer_security(spark, medium))
    assert mart.columns == list(customers.ANONYMIZED_COLUMNS)


def test_leak_scan_finds_planted_leak(spark, small):
    staged = customers.stage_customer_pii(read_table(spark, small, "customer_pii"))
    leaky = customers.anonymized_customers(customers.customer_security(staged)).withColumn(
        "customer_name", F.lit(None).cast("string"))
    victim = staged.where(F.col("real_name").isNotNull()).select("customer_id", "real_name").first()
    leaky = leaky.withColumn("customer_name", F.when(F.col("customer_id") == victim.customer_id,
                                                     F.upper(F.lit(victim.real_name))))
    found = customers.leak_scan(leaky, staged).collect()
    assert [(r.customer_id, r.column_name, r.kind) for r in found] == [
        (victim.customer_id, "customer_name", "name")]


def test_first_geo_per_zip_is_stable_and_first(spark, medium):
    ordered = customers.read_ordered(spark, medium, "geolocation")
    base = {r[0]: (r[1], r[2]) for r in customers.first_geo_per_zip(ordered).collect()}
    again = {r[0]: (r[1], r[2]) for r in customers.first_geo_per_zip(ordered.repartition(17)).collect()}
    assert base == again
    pdf = read_table(spark, medium, "geolocation").toPandas()
    firsts = pdf.groupby("geolocation_zip_code_prefix", sort=False).first()
    assert len(firsts) == len(base)
    for zip_code, row in firsts.iterrows():
        assert base[zip_code] == (row.geolocation_lat, row.geolocation_lng)


def test_geo_enrich_keeps_every_customer(spark, medium):
    places = read_table(spark, medium, "customer_places")
    enriched = customers.customer_geo_enrich(spark, medium)
    assert enriched.count() == places.count()
    assert enriched.where(F.col("customer_zip_code_prefix").isNull()
                          & F.col("geolocation_lat").isNotNull()).count() == 0


def test_stand_in_pii_is_repeatable_and_well_formed(spark, small, scratch):
    import tempfile
    a = customers.customer_pii_preparation(spark, small, seed=3, path=tempfile.mkdtemp(dir=scratch))
    b = customers.customer_pii_preparation(spark, small, seed=3, path=tempfile.mkdtemp(dir=scratch))
    rows_a = sorted(a.collect(), key=lambda r: (r.customer_id, r.home_address or ""))
    rows_b = sorted(b.collect(), key=lambda r: (r.customer_id, r.home_address or ""))
    assert rows_a == rows_b
    places = read_table(spark, small, "customer_places")
    assert len(rows_a) == places.count()
    for r in rows_a:
        assert r.real_name and r.phone_number and r.email.count("@") == 1
        if r.home_address is not None:
            assert "\n" not in r.home_address and " - " in r.home_address
    other = customers.customer_pii_preparation(spark, small, seed=4, path=tempfile.mkdtemp(dir=scratch))
    assert sorted(r.real_name for r in other.collect()) != sorted(r.real_name for r in rows_a)


def test_identity_groups_cover_every_customer(spark, medium):
    groups = customers.customer_identity_groups(spark, medium)
    staged = customers.stage_customer_pii(read_table(spark, medium, "customer_pii"))
    assert groups.count() == staged.select("customer_id").distinct().count()
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n"), F.max("group_size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0


def test_distance_matches_python_haversine(spark, small):
    rows = geo.seller_customer_distance(spark, small).limit(50).collect()
    assert rows
    coords = {r[0]: (r[1], r[2]) for r in customers.geolocation_first_per_zip(spark, small).collect()}
    sellers = {r.seller_id: r.seller_zip_code_prefix for r in read_table(spark, small, "sellers").collect()}
    places = {r.customer_id: r.customer_zip_code_prefix
              for r in read_table(spark, small, "customer_places").collect()}
    for r in rows:
        (la1, lo1), (la2, lo2) = coords[sellers[r.seller_id]], coords[places[r.customer_id]]
        p1, p2 = math.radians(la1), math.radians(la2)
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        assert math.isclose(r.distance_km, 2 * 6371.0 * math.asin(math.sqrt(a)), rel_tol=1e-9,
                            abs_tol=1e-6)


def test_freight_bands_match_pandas(spark, small):
    located = geo.seller_customer_distance(spark, small).toPandas()
    items = read_table(spark, small, "order_items").toPandas().drop_duplicates()
    rows = located.merge(items[["order_id", "order_item_id", "price"]], on=["order_id", "order_item_id"])

    def band(km):
        for lo, hi in ((0, 100), (100, 500), (500, 1000), (1000, 2000)):
            if km < hi:
                return f"{lo}-{hi}"
        return "2000+"

    rows["band"] = rows["distance_km"].map(band)
    got = {r.distance_band: r for r in geo.freight_share_by_distance_band(spark, small).collect()}
    assert set(got) == set(rows["band"])
    for name, g in rows.groupby("band"):
        both = g.dropna(subset=["price", "freight_value"])
        r = got[name]
        assert r["items"] == len(g)
        assert math.isclose(r.avg_freight, g["freight_value"].mean(), rel_tol=1e-9)
        assert math.isclose(r.freight_share, both["freight_value"].sum() / both["price"].sum(),
                            rel_tol=1e-9)
