"""Text cleaning expressions. Every function maps Column -> Column and stays JVM-side."""

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed at both ends of cleaned text: U+0009..U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_text(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; inner text is kept. NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def lower_trimmed(c: Column) -> Column:
    """Trim, then Unicode lower case (emails)."""
    return F.lower(trim_text(c))


def upper_trimmed(c: Column) -> Column:
    """Trim, then Unicode upper case (state codes)."""
    return F.upper(trim_text(c))


def normalize_case(c: Column, upper: bool = False) -> Column:
    """Trim, then lower case (emails) or upper case (state codes)."""
    return upper_trimmed(c) if upper else lower_trimmed(c)


@lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """Characters and what is left of them without accents, for ``translate``.

    The first part pairs every character whose canonical decomposition is one base letter and
    combining marks with that letter. The marks themselves follow without a counterpart, which makes
    ``translate`` drop them. Generated from the Unicode database; Hangul is left to arithmetic.
    """
    source, base, marks = [], [], []
    for character in map(chr, range(0x80, 0x110000)):
        if unicodedata.category(character).startswith("M"):
            marks.append(character)
        elif unicodedata.decomposition(character) and not "\uac00" <= character <= "\ud7a3":
            left = [c for c in unicodedata.normalize("NFD", character) if not unicodedata.category(c).startswith("M")]
            if left != [character]:
                source.append(character)
                base += left
    return "".join(source + marks), "".join(base)


def _character(code: Column) -> Column:
    """The character of a code point below 65,536."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _hangul_letters(character: Column) -> Column:
    """The two or three letters that make up a Hangul syllable; other characters stay."""
    place = F.ascii(character) - 0xAC00
    lead, vowel, tail = 0x1100 + F.floor(place / 588), 0x1161 + F.floor(place % 588 / 28), place % 28
    letters = F.concat(_character(lead), _character(vowel), F.when(tail > 0, _character(0x11A7 + tail)).otherwise(""))
    return F.when(character.between("\uac00", "\ud7a3"), letters).otherwise(character)


def fold_accents(c: Column) -> Column:
    """Trim, canonically decompose, drop combining marks, lower-case: 'São' -> 'sao'.

    Characters without a decomposition ('ł', 'º', 'ß', mis-decoded bytes) stay as they are.
    """
    text = trim_text(c)
    plain = F.translate(text, *decomposition_table())
    letters = F.array_join(F.transform(F.split(plain, ""), _hangul_letters), "")
    return F.lower(F.when(text.rlike("[\uac00-\ud7a3]"), letters).otherwise(plain))


def sentinel_to_null(c: Column, sentinel: str = "NaN") -> Column:
    """NULL where the value equals the sentinel exactly (case-sensitive, untrimmed)."""
    return F.nullif(c, F.lit(sentinel))


def flatten_newlines(c: Column) -> Column:
    """Each line feed becomes one space; carriage returns stay."""
    return F.replace(c, F.lit("\n"), F.lit(" "))


def fill_default(c: Column, default: str = "unknown") -> Column:
    """Replace NULL by a default; empty strings stay."""
    return F.coalesce(c, F.lit(default))
