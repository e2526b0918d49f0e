"""Text expressions: labels, keyword flags, address parts and hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; null if any part is null.

    A delimiter keeps ('ab', 'c') and ('a', 'bc') apart. MD5 agrees across engines, unlike ``hash``.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.md5(F.concat(*cols))


def keyword_flag(c: Column | str, word: str) -> Column:
    """Case-sensitive substring test (so 'debug-logging' contains 'bug')."""
    return _col(c).contains(word)


def address_one_line(c: Column | str) -> Column:
    """Replace every line break (CRLF, CR or LF) with ', '."""
    return F.regexp_replace(_col(c), r"\r\n|\r|\n", ", ")


def second_last_token(c: Column | str, sep: str = " ") -> Column:
    """The second-last token after splitting on single ``sep`` characters; null if fewer than two."""
    return F.try_element_at(F.split(_col(c), sep, -1), F.lit(-2))
