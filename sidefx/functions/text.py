"""Text normalisation rules used across the tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are neither letters nor digits, in any script.
NON_ALNUM_RUN = r"[^\p{L}\p{N}]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Trim outer spaces and upper-case; an empty result becomes NULL."""
    t = F.upper(F.trim(_c(c)))
    return F.when(t != "", t)


def clean_words(c: Column | str) -> Column:
    """Upper-case, turn each run of non-alphanumerics into one space, trim.

    Used to compare product spellings with canonical names: 'Zoravin®',
    'zoravin tablet' and 'ZORAVIN 10 MG' all start with the word ZORAVIN.
    NULL stays NULL.
    """
    return F.trim(F.regexp_replace(F.upper(_c(c)), NON_ALNUM_RUN, " "))


def clean_label(c: Column | str) -> Column:
    """Upper-case, collapse each run of white space to one space, trim."""
    return F.trim(F.regexp_replace(F.upper(_c(c)), r"\s+", " "))


def slug(c: Column | str) -> Column:
    """Lower-case identifier of a label: CROHN'S DISEASE -> crohn_s_disease."""
    s = F.regexp_replace(F.lower(_c(c)), NON_ALNUM_RUN, "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def url_decode_lenient(c: Column | str) -> Column:
    """Decode a URL query value: '+' is a space, %XX a UTF-8 byte.

    A '%' not followed by two hex digits is kept literally, as browsers and
    most servers do, instead of failing the whole value.
    """
    escaped = F.regexp_replace(_c(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)
