"""Case- and accent-insensitive name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode Combining Diacritical Marks block.
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek and Cyrillic letter to its base letter."""
    # Lowercasing can yield a final sigma (by position in the word) or a dotless i (by locale).
    mapping = {"ς": "σ", "ı": "i"}
    for letter in map(chr, range(0x00C0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        is_accented = (
            letter.isalpha()
            and marks
            and all(mark in _COMBINING_MARKS for mark in marks)
        )
        if is_accented and letter == letter.lower():
            mapping[letter] = base
    return mapping


_UNACCENT_MAP = _build_unaccent_map()
_ACCENTED = "".join(_UNACCENT_MAP)
_BARE = "".join(_UNACCENT_MAP.values())


def match_key(column: str) -> Column:
    """Normalize a name into a match key by lowercasing it and stripping accents.

    Whitespace and nulls are preserved. The key is a plain string, so it can be stored, and
    grouping by it uses a hash aggregate, whereas a collation would force a sort.
    """
    is_ascii = f"octet_length({column}) = length({column})"
    unaccented = (
        f"translate(lower({column}), '{_ACCENTED}{_COMBINING_MARKS}', '{_BARE}')"
    )
    return F.expr(f"if({is_ascii}, lower({column}), {unaccented})")


def match_key_of(name: str) -> str:
    """Return the ``match_key`` of a Python string."""
    return name.lower().translate(str.maketrans(_ACCENTED, _BARE, _COMBINING_MARKS))


def matches_any(column: str, *choices: str) -> Column:
    """Check whether the column equals any choice, ignoring case and accents; false for null."""
    return match_key(column).isin(*map(match_key_of, choices)).eqNullSafe(True)


def customer_name() -> Column:
    """Concatenate the first and last name; null if either is missing."""
    return F.concat("customer_fname", F.lit(" "), "customer_lname").alias(
        "customer_name"
    )
