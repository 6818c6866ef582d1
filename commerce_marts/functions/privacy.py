"""Pseudonymisation and address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_marts.functions.text import trim_text

MASK = "*****"


def hash_pii(c: Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL stays NULL, '' hashes as ''.

    Unsalted by default, which keeps hashes joinable across systems but makes them
    pseudonyms rather than anonymous values; a salt prefixes the text before hashing.
    """
    text = F.concat(F.lit(salt), c) if salt else c
    return F.sha2(text, 256)


def mask_constant() -> Column:
    """The same mask for every row, NULL names included."""
    return F.lit(MASK)


def generalize_address(c: Column, strict: bool = False) -> Column:
    """Text after the first comma, up to the next line feed or the end, trimmed.

    NULL when the address is NULL or holds no comma; 'abc,' gives ''. This keeps whatever
    follows the street (a house number, the coordinates). ``strict=True`` returns only
    'city - state, zip' instead (``city_level_address``).
    """
    if strict:
        return city_level_address(c)
    after_comma = F.get(F.regexp_extract_all(c, F.lit(r",([^\n]*)"), 1), 0)
    return trim_text(after_comma)


_COORDINATE_SUFFIX = r" \(Lat: [^()]*, Lng: [^()]*\)$"


def city_level_address(c: Column) -> Column:
    """Strict generalisation: only 'city - state, zip'.

    Drops a trailing ' (Lat: .., Lng: ..)' part, then keeps the text after the second-to-last
    comma, trimmed. NULL when the address is NULL or has fewer than two commas left.
    """
    bare = F.regexp_replace(c, _COORDINATE_SUFFIX, "")
    parts = F.split(bare, ",", -1)
    n = F.size(parts)
    tail = F.array_join(F.slice(parts, F.greatest(n - 1, F.lit(1)), 2), ",")
    return F.when(n >= 3, trim_text(tail))


def format_address(street: Column, city: Column, state: Column, zip_code: Column,
                   lat: Column, lng: Column) -> Column:
    """'<street>, <city> - <state>, <zip>' plus ' (Lat: x, Lng: y)' to five places when both
    coordinates exist. NULL when city, state or zip is NULL."""
    base = F.concat(street, F.lit(", "), city, F.lit(" - "), state, F.lit(", "),
                    zip_code.cast("string"))
    coords = F.concat(F.lit(" (Lat: "), F.format_string("%.5f", F.round(lat, 5)),
                      F.lit(", Lng: "), F.format_string("%.5f", F.round(lng, 5)), F.lit(")"))
    suffix = F.when(lat.isNotNull() & lng.isNotNull(), coords).otherwise(F.lit(""))
    return F.when(city.isNotNull() & state.isNotNull() & zip_code.isNotNull(),
                  F.concat(base, suffix))
