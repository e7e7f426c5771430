"""Text in one spelling: white space, case and accents, by built-in functions only."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Any white space of Unicode, for Java's regular expressions.
SPACE = r"(?U)\s"


@cache
def accented_letters() -> tuple[str, str]:
    """Every lower-case or caseless character that is one letter with combining marks, and the letters without them."""
    pairs = []
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        apart = unicodedata.normalize("NFD", c) if unicodedata.decomposition(c) else c
        plain = "".join(x for x in apart if not unicodedata.category(x).startswith("M"))
        if plain != apart and len(plain) == 1 and c == c.lower():
            pairs.append((c, plain))
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def trimmed(text: Column | str) -> Column:
    """The text without white space at its ends; NULL if nothing is left."""
    inner = F.regexp_replace(text, rf"^{SPACE}+|{SPACE}+$", "")
    return F.when(inner != "", inner)


def plain_words(text: Column | str) -> Column:
    """Lower-case text without accents, its words parted by single spaces; NULL if nothing is left."""
    accented, plain = accented_letters()
    bare = F.regexp_replace(F.translate(F.lower(text), accented, plain), r"\p{M}+", "")
    return F.regexp_replace(trimmed(bare), rf"{SPACE}+", " ")
