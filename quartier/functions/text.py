"""Text normalization and match keys for French place names and personal names."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName, as_column

# ASCII replacements for characters with no canonical Unicode decomposition.
LIGATURES = {"œ": "oe", "æ": "ae", "ß": "ss"}
HOMOGLYPHS = {
    "ø": "o",
    "‘": "'",
    "’": "'",
    "\N{EN DASH}": "-",
    "\N{NO-BREAK SPACE}": " ",
}

# Sentinel key for a null town name.
NO_TOWN = "none"

_COMMON_FOLDS = {
    "é": "e",
    "É": "e",
    "è": "e",
    "ê": "e",
    "ë": "e",
    "â": "a",
    "ô": "o",
    "ç": "c",
    "œ": "oe",
}
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_ACCENTS_AFTER_LATIN_LETTER = r"[\x{300}-\x{36f}](?<=\p{IsLatin}.)[\x{300}-\x{36f}]*"


def _build_character_folds() -> dict[str, str]:
    folds = dict(HOMOGLYPHS)
    for letter in map(chr, chain(*_LATIN_BLOCKS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter:
            folds[letter] = HOMOGLYPHS.get(base, base)
    return folds


_FOLDS = _build_character_folds()


def fold(text: ColumnOrName) -> Column:
    """Lowercase text and fold Latin letters and typographic punctuation to ASCII.

    Strips precomposed and combining accents, leaving other scripts intact. Literal replacements of common
    letters handle most French text, so only strings that are still non-ASCII take the slower general path.
    """
    for letter, replacement in _COMMON_FOLDS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    lowered = F.lower(text)
    folded = F.regexp_replace(lowered, _ACCENTS_AFTER_LATIN_LETTER, "")
    folded = F.translate(folded, "".join(_FOLDS), "".join(_FOLDS.values()))
    for ligature, letters in LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(letters))
    return F.when(F.octet_length(lowered) == F.length(lowered), lowered).otherwise(
        folded
    )


def place_key(name: ColumnOrName) -> Column:
    """Build a strict place key: ASCII-folded, with hyphens as spaces and no trimming or abbreviation expansion."""
    return fold(F.replace(name, F.lit("-"), F.lit(" ")))


def town_key(name: ColumnOrName) -> Column:
    """Build the place key for a town or commune. Null names share a sentinel key, so they match each other."""
    return F.coalesce(place_key(name), F.lit(NO_TOWN))


def locality_key(name: ColumnOrName) -> Column:
    """Build the place key for a locality, neighbourhood or street. Null becomes an empty string."""
    return F.coalesce(place_key(name), F.lit(""))


def loose_key(name: ColumnOrName) -> Column:
    """Build a lenient town key: strip punctuation and any CEDEX suffix, and expand St and Ste. Null if empty."""
    normalized = F.regexp_replace(fold(name), "[^a-z0-9]+", " ")
    before_cedex = F.trim(F.regexp_replace(normalized, r"\bcedex\b.*", ""))
    return F.nullif(F.regexp_replace(before_cedex, r"\bst(e?)\b", "saint$1"), F.lit(""))


def bare_key(text: ColumnOrName) -> Column:
    """Build an ASCII-folded alphanumeric key. Null becomes an empty string."""
    return F.coalesce(F.regexp_replace(fold(text), "[^a-z0-9]+", ""), F.lit(""))


def pooled_name(first_name: ColumnOrName) -> Column:
    """ASCII-fold and trim a first name so that spelling variants share a key. Null if empty."""
    return F.nullif(F.trim(fold(first_name)), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return as_column(text).isNull() | (F.trim(text) == "")
