"""Tokenizers for text lines.

* Word tokens: lower-case by Unicode rules, then split on every run of characters that are
  not ASCII letters, ASCII digits or underscore, dropping empty tokens. Accents, apostrophes
  and non-Latin letters therefore split or vanish: ``Straße`` gives ``stra`` and ``e``.
* Verbatim tokens: split at every single space (U+0020) with the behaviour of Java's
  ``String.split(" ")``: leading and inner empty tokens are kept, trailing ones dropped; an
  empty line gives one empty token and a line of only spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters outside ASCII word characters separate word tokens.
NON_WORD = r"[^A-Za-z0-9_]+"


def word_tokens(line: Column, separator: str = NON_WORD) -> Column:
    """Array of the line's lower-cased word tokens, empty tokens removed (NULL line -> NULL)."""
    return F.filter(F.split(F.lower(line), separator), lambda t: t != "")


def verbatim_tokens(line: Column) -> Column:
    """Array of the line's space-separated tokens with Java split semantics (NULL -> NULL)."""
    trimmed = F.rtrim(line, F.lit(" "))
    only_spaces = (line != "") & (trimmed == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
