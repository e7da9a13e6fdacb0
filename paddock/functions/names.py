"""Keys under which different spellings of one team's name are equal."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that names spell out or shorten.
SHORT_WORDS = {"university": "univ", "institute": "inst", "technology": "tech"}


def _plain_letters() -> tuple[str, str]:
    """Every letter that is another letter with accents, and those other letters."""
    accented, plain = [], []
    for code in range(0xC0, 0x10000):
        base = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c)]
        if len(base) == 1 and base[0] != chr(code) and base[0].isalpha():
            accented.append(chr(code))
            plain += base
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _plain_letters()


def name_key(name: Column) -> Column:
    """``name`` without accents, case, spaces, punctuation and a leading "the", common words shortened.

    Null if nothing is left: such a name is like no other.
    """
    # Accents may also stand as characters of their own behind their letter.
    key = F.lower(F.regexp_replace(F.translate(name, ACCENTED, PLAIN), r"\p{M}", ""))
    for word, short in SHORT_WORDS.items():
        key = F.regexp_replace(key, rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])", short)
    key = F.regexp_replace(key, r"^[^\p{L}\p{N}]*the(?![\p{L}\p{N}])", "")
    return F.nullif(F.regexp_replace(key, r"[^\p{L}\p{N}]", ""), F.lit(""))
