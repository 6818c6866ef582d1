"""Customer models: pseudonymised and restricted marts, geo enrichment, identity linking.

The intermediate model puts cleaned PII next to its pseudonymised forms. The analyst mart
takes only the pseudonymised columns (an allow-list, so a new clear column cannot leak in);
the CRM mart keeps the clear columns and is published to the restricted store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.privacy import (city_level_address, format_address,
                                              generalize_address, hash_pii, mask_constant)
from commerce_marts.functions.text import fold_accents
from commerce_marts.operators.components import connected_components
from commerce_marts.operators.dedup import dedup_keep_first
from commerce_marts.plans import facts
from commerce_marts.plans.staging import TRIM_SQL, stage_customer_pii, staging_ctes
from commerce_marts.session import checkpoint_root, job_output, stored
from commerce_marts.sources.catalog import publish_restricted, publish_table
from commerce_marts.sources.csv import csv_export, csv_load_declared
from commerce_marts.sources.tables import read_ordered, read_table

ANONYMIZED_COLUMNS = ("customer_id", "email_id", "phone_id", "customer_name", "city_state_zip",
                      "original_city", "original_state")
CLEAR_COLUMNS = ("customer_id", "real_name", "email", "phone_number", "home_address",
                 "original_city", "original_state")
PII_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLEAR_COLUMNS])


def customer_security(staged_pii: DataFrame, salt: str | None = None) -> DataFrame:
    """The cleaned seven columns plus hashed email and phone, masked name and the address
    after its first comma."""
    return staged_pii.select(
        *CLEAR_COLUMNS,
        hash_pii(F.col("email"), salt).alias("email_hash"),
        hash_pii(F.col("phone_number"), salt).alias("phone_number_hash"),
        mask_constant().alias("real_name_masked"),
        generalize_address(F.col("home_address")).alias("home_address_generalized"),
    )


def anonymized_customers(security: DataFrame) -> DataFrame:
    """Allow-list projection of the pseudonymised columns for analysts."""
    return security.select(
        "customer_id",
        F.col("email_hash").alias("email_id"),
        F.col("phone_number_hash").alias("phone_id"),
        F.col("real_name_masked").alias("customer_name"),
        F.col("home_address_generalized").alias("city_state_zip"),
        "original_city", "original_state",
    )


def crm_customers(security: DataFrame) -> DataFrame:
    return security.select(*CLEAR_COLUMNS)


def _security(spark: SparkSession, base: str) -> DataFrame:
    return customer_security(stage_customer_pii(read_table(spark, base, "customer_pii")))


def int_customer_security(spark: SparkSession, base: str) -> DataFrame:
    return _security(spark, base)


def dim_customers_anonymized(spark: SparkSession, base: str) -> DataFrame:
    """Publish the analyst mart to the core database, tagged 'analytics'; return its rows."""
    table = publish_table(anonymized_customers(_security(spark, base)),
                          "dim_customers_anonymized")
    return spark.table(table)


def dim_customers_crm(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clear CRM mart to the restricted database; return its rows."""
    table = publish_restricted(crm_customers(_security(spark, base)), "dim_customers_crm")
    return spark.table(table)


def person_contacts(spark: SparkSession, base: str) -> DataFrame:
    """One current contact record per person from the personal data under all their customer ids.

    Name, e-mail and phone each come from the id that ordered last among those that have them; the
    address comes with its city and state from one id. Ids without orders come last, ties go to the
    greatest id. Everything is picked in one aggregation per person, combined on the map side."""
    pii = stage_customer_pii(read_table(spark, base, "customer_pii")).distinct()
    last = (facts.orders(spark, base, "customer_id", "order_purchase_timestamp").groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("last")))
    newest = F.struct("last", "customer_id")  # NULL is the smallest
    latest = lambda c, value: F.max_by(value, F.when(F.col(c) != "", newest))
    place = F.struct("home_address", "original_city", "original_state")
    return (pii.join(facts.customers(spark, base, "customer_unique_id"), "customer_id").join(last, "customer_id", "left")
            .groupBy("customer_unique_id")
            .agg(*(latest(c, F.col(c)).alias(c) for c in ("real_name", "email", "phone_number")),
                 latest("home_address", place).alias("place"), F.count_distinct("customer_id").alias("customer_ids"))
            .select("customer_unique_id", "real_name", "email", "phone_number", "place.*", "customer_ids"))


def crm_person_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Publish the contact records to the restricted database, so that marketing writes to each
    person once."""
    return spark.table(publish_restricted(person_contacts(spark, base), "crm_person_contacts"))


_CLEAN_PII = ", ".join(f"{'lower' if c == 'email' else ''}({TRIM_SQL.format(c)}) AS {c}" for c in CLEAR_COLUMNS[1:])
_FIRST = "first({0} ORDER BY last DESC NULLS LAST, customer_id DESC) FILTER ({1} != '') AS {0}"
CRM_PERSON_CONTACTS_SQL = (
    f"WITH p AS (SELECT DISTINCT customer_id, {_CLEAN_PII} FROM customer_pii), "
    "c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customer_places), "
    "l AS (SELECT customer_id, max(order_purchase_timestamp) AS last FROM order_headers GROUP BY 1) "
    "SELECT customer_unique_id, " + ", ".join(_FIRST.format(c, c if c in CLEAR_COLUMNS[1:4] else "home_address") for c in CLEAR_COLUMNS[1:])
    + ", count(DISTINCT customer_id) AS customer_ids FROM p JOIN c USING (customer_id) LEFT JOIN l USING (customer_id) GROUP BY 1")


def address_city_level(spark: SparkSession, base: str) -> DataFrame:
    staged = stage_customer_pii(read_table(spark, base, "customer_pii"))
    return staged.select("customer_id",
                         city_level_address(F.col("home_address")).alias("city_state_zip"))


def leak_scan(anonymized: DataFrame, staged_pii: DataFrame) -> DataFrame:
    """Rows of the analyst mart whose pseudonymised columns equal, ignoring case, a clear
    name, email or phone of the same customer. An empty result proves no leak."""
    clear = (staged_pii.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.lit("name").alias("kind"), F.col("real_name").alias("value")),
            F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
            F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value")),
        )).alias("c"))
        .select("customer_id", "c.kind", F.lower(F.col("c.value")).alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct())
    checked = ("email_id", "phone_id", "customer_name", "city_state_zip")
    published = (anonymized.select(
        "customer_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.lower(F.col(c)).alias("value")) for c in checked]))
        .alias("p"))
        .select("customer_id", "p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .distinct())
    return (published.join(clear, ["customer_id", "value"])
                     .select("customer_id", "column_name", "kind").distinct())


def pii_leak_scan(spark: SparkSession, base: str) -> DataFrame:
    staged = stage_customer_pii(read_table(spark, base, "customer_pii"))
    return leak_scan(anonymized_customers(customer_security(staged)), staged)


def shared_email_hash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Hashed emails held by two or more distinct customer ids (the clear email stays
    hidden). The count is a map-side-combined distinct aggregation, safe for a hot hash."""
    sec = _security(spark, base)
    return (sec.where(F.col("email_hash").isNotNull())
               .select("email_hash", "customer_id").distinct()
               .groupBy("email_hash").agg(F.count(F.lit(1)).alias("customers"))
               .where(F.col("customers") >= 2))


def hash_links(holders: DataFrame) -> DataFrame:
    """Edges (u, v) from each holder (customer_id, h) of a hash to its smallest holder.

    The smallest holders are stored first, so that the join can split a hash with very many
    holders among several tasks."""
    anchors = stored(holders.groupBy("h").agg(F.min("customer_id").alias("anchor")))
    return (holders.join(anchors, "h")
                   .select(F.col("customer_id").alias("u"), F.col("anchor").alias("v"))
                   .where(F.col("u") != F.col("v")))


def identity_groups(security: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared email or phone hash.

    The cleaned data is read and hashed once: each row becomes (customer_id, hash) pairs
    (plus one pair without a hash, so that customers without any keep a row), written once
    as a checkpoint. Each hash then links its holders to its smallest holder (a star, never
    all pairs), and the components of those links are found in DataFrame rounds. Every
    customer id gets a row; an unlinked id is its own group of size 1.
    """
    checkpoint_root(security.sparkSession)
    pairs = (security.where(F.col("customer_id").isNotNull())
             .select("customer_id", F.explode(F.array(
                 F.concat(F.lit("e:"), "email_hash"), F.concat(F.lit("p:"), "phone_number_hash"),
                 F.lit(None).cast("string"))).alias("h"))
             .distinct().checkpoint(eager=True))
    holders = pairs.where(F.col("h").isNotNull())
    labels = connected_components(hash_links(holders))
    nodes = pairs.select("customer_id").distinct()
    grouped = (nodes.join(labels.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                    .select("customer_id",
                            F.coalesce("component", "customer_id").alias("group_id")))
    sizes = stored(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return identity_groups(_security(spark, base))


def first_geo_per_zip(ordered_geo: DataFrame) -> DataFrame:
    """One coordinate per zip prefix: the first row of the zip in read order (``_file``,
    ``_row``), whatever comes later. Stable under any partitioning.

    Two steps keep the heavy one a hash aggregation: per (zip, file) the row with the smallest
    row index (fixed-width buffers, combined map-side, so a hot zip is reduced inside each
    task), then per zip the entry of the first file, over the few files a zip appears in.
    """
    zip_col = "geolocation_zip_code_prefix"
    per_file = ordered_geo.groupBy(zip_col, "_file").agg(
        F.min_by("geolocation_lat", "_row").alias("geolocation_lat"),
        F.min_by("geolocation_lng", "_row").alias("geolocation_lng"))
    return dedup_keep_first(per_file, [zip_col], ["_file"], ["geolocation_lat", "geolocation_lng"])


def geolocation_first_per_zip(spark: SparkSession, base: str) -> DataFrame:
    return first_geo_per_zip(read_ordered(spark, base, "geolocation"))


def geo_enrich(customers: DataFrame, first_geo: DataFrame | None) -> DataFrame:
    """Left join customers to one coordinate per zip; a NULL or unknown zip gives NULLs.

    The right side has one row per zip, so the join never adds rows. Whether it is broadcast
    is left to adaptive execution, which sees the size of the aggregated side after it has
    been computed; otherwise it is a shuffle join on the zip.
    """
    if first_geo is None:
        return (customers.withColumn("geolocation_lat", F.lit(None).cast("double"))
                         .withColumn("geolocation_lng", F.lit(None).cast("double")))
    geo = first_geo.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                           "geolocation_lat", "geolocation_lng")
    return (customers.join(geo, customers["customer_zip_code_prefix"] == geo["_zip"], "left")
                     .drop("_zip"))


def customer_geo_enrich(spark: SparkSession, base: str) -> DataFrame:
    customers = read_table(spark, base, "customer_places").select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return geo_enrich(customers, geolocation_first_per_zip(spark, base))


# Invented word lists for stand-in personal data (common Brazilian given names, family
# names, street kinds and street names, and mail domains).
_GIVEN = ["Ana", "Bruno", "Carla", "Diego", "Eduarda", "Felipe", "Gabriela", "Heitor",
          "Isabela", "João", "Larissa", "Marcos", "Natália", "Otávio", "Paula", "Rafael",
          "Sofia", "Thiago", "Valentina", "Vinícius"]
_FAMILY = ["Almeida", "Barbosa", "Cardoso", "Costa", "Dias", "Ferreira", "Gomes", "Lima",
           "Martins", "Melo", "Oliveira", "Pereira", "Ribeiro", "Rocha", "Santos", "Silva",
           "Souza", "Teixeira"]
_STREET_KIND = ["Rua", "Avenida", "Travessa", "Alameda", "Praça"]
_STREET_NAME = ["das Flores", "Sete de Setembro", "XV de Novembro", "Tiradentes",
                "Dom Pedro II", "da Liberdade", "Santos Dumont", "Rio Branco",
                "Getúlio Vargas", "das Palmeiras", "Brasil", "Marechal Deodoro"]
_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com"]


def _pick_word(words: list[str], seed: int, field: str, key: str = "customer_id") -> F.Column:
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(key), F.lit(field)))
    idx = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % len(words) + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx.cast("int"))


def _digits(seed: int, field: str, n: int, key: str = "customer_id") -> F.Column:
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(key), F.lit(field)))
    number = F.conv(F.substring(digest, 1, 12), 16, 10).cast("decimal(20,0)")
    return F.lpad((number % (10 ** n)).cast("bigint").cast("string"), n, "0")


def synthetic_pii(customers: DataFrame, first_geo: DataFrame | None = None,
                  seed: int = 0) -> DataFrame:
    """Stand-in personal data for every customer row: invented name, email, phone and street
    derived from a hash of (seed, customer_id, field), so a seed always gives the same values.
    Keeps the real id, city, state and zip, and the zip's first coordinates in the address.
    """
    enriched = geo_enrich(customers, first_geo)
    given = _pick_word(_GIVEN, seed, "given")
    family = _pick_word(_FAMILY, seed, "family")
    family2 = _pick_word(_FAMILY, seed, "family2")
    name = F.concat_ws(" ", given, family, family2)
    email_user = F.concat(fold_accents(given), F.lit("."), fold_accents(family),
                          _digits(seed, "email_n", 2))
    email = F.concat(email_user, F.lit("@"), _pick_word(_DOMAINS, seed, "domain"))
    phone = F.concat(F.lit("+55 ("), (F.lit(11) + _digits(seed, "ddd", 2).cast("int") % 89)
                     .cast("string"), F.lit(") 9"), _digits(seed, "phone_a", 4), F.lit("-"),
                     _digits(seed, "phone_b", 4))
    street = F.concat_ws(" ", _pick_word(_STREET_KIND, seed, "street_kind"),
                         _pick_word(_STREET_NAME, seed, "street_name"))
    street = F.concat(street, F.lit(", "),
                      (_digits(seed, "house", 4).cast("int") % 2000 + 1).cast("string"))
    address = format_address(street, F.col("customer_city"), F.col("customer_state"),
                             F.col("customer_zip_code_prefix"), F.col("geolocation_lat"),
                             F.col("geolocation_lng"))
    return enriched.select(
        "customer_id", name.alias("real_name"), email.alias("email"),
        phone.alias("phone_number"), address.alias("home_address"),
        F.col("customer_city").alias("original_city"),
        F.col("customer_state").alias("original_state"),
    )


def customer_pii_preparation(spark: SparkSession, base: str, seed: int = 0,
                             path: str | None = None) -> DataFrame:
    """Stand-in PII for every customer record, written as UTF-8 CSV with a header.

    Returns the rows read back from the written files.
    """
    customers = read_table(spark, base, "customer_places").select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    prepared = synthetic_pii(customers, geolocation_first_per_zip(spark, base), seed)
    path = path or job_output(spark, "customer_pii_preparation", base)
    csv_export(prepared, path)
    return csv_load_declared(spark, path, PII_SCHEMA)


# Reference SQL (DuckDB) over the raw tables registered as views.
_SECURITY_SQL = (
    "SELECT *, sha256(email) AS email_hash, sha256(phone_number) AS phone_number_hash, "
    "'*****' AS real_name_masked, "
    "CASE WHEN contains(home_address, ',') THEN "
    + TRIM_SQL.format("regexp_extract(home_address, ',([^\\n]*)', 1)")
    + " END AS home_address_generalized FROM stg_customer_pii")

INT_CUSTOMER_SECURITY_SQL = (staging_ctes("stg_customer_pii")
                             + f", sec AS ({_SECURITY_SQL}) SELECT * FROM sec")

DIM_CUSTOMERS_ANONYMIZED_SQL = (
    staging_ctes("stg_customer_pii") + f", sec AS ({_SECURITY_SQL}) "
    "SELECT customer_id, email_hash AS email_id, phone_number_hash AS phone_id, "
    "real_name_masked AS customer_name, home_address_generalized AS city_state_zip, "
    "original_city, original_state FROM sec")

DIM_CUSTOMERS_CRM_SQL = staging_ctes("stg_customer_pii") + " SELECT * FROM stg_customer_pii"

ADDRESS_CITY_LEVEL_SQL = (
    staging_ctes("stg_customer_pii")
    + ", bare AS (SELECT customer_id, string_split(regexp_replace(home_address, "
      "' \\(Lat: [^()]*, Lng: [^()]*\\)$', ''), ',') AS parts FROM stg_customer_pii) "
      "SELECT customer_id, CASE WHEN len(parts) >= 3 THEN "
    + TRIM_SQL.format("array_to_string(list_slice(parts, len(parts) - 1, len(parts)), ',')")
    + " END AS city_state_zip FROM bare")

SHARED_EMAIL_HASH_GROUPS_SQL = (
    staging_ctes("stg_customer_pii")
    + " SELECT sha256(email) AS email_hash, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers "
      "FROM stg_customer_pii WHERE email IS NOT NULL GROUP BY 1 "
      "HAVING count(DISTINCT customer_id) >= 2")

CUSTOMER_IDENTITY_GROUPS_SQL = (
    staging_ctes("stg_customer_pii").replace("WITH ", "WITH RECURSIVE ", 1)
    + ", holders AS (SELECT DISTINCT customer_id, 'e:' || sha256(email) AS h FROM stg_customer_pii "
      "WHERE email IS NOT NULL AND customer_id IS NOT NULL UNION SELECT DISTINCT customer_id, "
      "'p:' || sha256(phone_number) FROM stg_customer_pii "
      "WHERE phone_number IS NOT NULL AND customer_id IS NOT NULL), "
      "links AS (SELECT DISTINCT a.customer_id AS u, b.customer_id AS v FROM holders a "
      "JOIN holders b ON a.h = b.h), "
      "nodes AS (SELECT DISTINCT customer_id FROM stg_customer_pii WHERE customer_id IS NOT NULL), "
      "reach(u, v) AS (SELECT customer_id, customer_id FROM nodes "
      "UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u) "
      "SELECT u AS customer_id, min(v) AS group_id, CAST(count(DISTINCT v) AS BIGINT) AS group_size "
      "FROM reach GROUP BY u")

PII_LEAK_SCAN_SQL = (
    staging_ctes("stg_customer_pii") + f", sec AS ({_SECURITY_SQL}), "
    "clear AS (SELECT customer_id, 'name' AS kind, lower(real_name) AS value FROM stg_customer_pii "
    "UNION ALL SELECT customer_id, 'email', lower(email) FROM stg_customer_pii "
    "UNION ALL SELECT customer_id, 'phone', lower(phone_number) FROM stg_customer_pii), "
    "published AS (SELECT customer_id, 'email_id' AS column_name, lower(email_hash) AS value FROM sec "
    "UNION ALL SELECT customer_id, 'phone_id', lower(phone_number_hash) FROM sec "
    "UNION ALL SELECT customer_id, 'customer_name', lower(real_name_masked) FROM sec "
    "UNION ALL SELECT customer_id, 'city_state_zip', lower(home_address_generalized) FROM sec) "
    "SELECT DISTINCT p.customer_id, p.column_name, c.kind FROM published p JOIN clear c "
    "ON p.customer_id = c.customer_id AND p.value = c.value "
    "WHERE c.value IS NOT NULL AND c.value <> ''")
