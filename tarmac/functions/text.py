"""Text expressions: null tokens, stripping and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a delimited-file reader treats as missing by default. A cell is null
# when it equals one of these exactly (whole cell, case-sensitive, untrimmed); "\N" is
# deliberately not among them.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# White space at either end of a value: the Unicode White_Space class plus the four
# ASCII separator controls 0x1C-0x1F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def null_tokens(col: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null when the whole cell equals a token; the value itself otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def strip(col: Column | str) -> Column:
    """Remove white space of any kind (tabs, no-break spaces, ...) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    # Nearly all values begin and end with a visible ASCII character and are kept without a pattern search.
    bare = F.left(c, F.lit(1)).between("!", "~") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(bare, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def rtrim_spaces(col: Column | str) -> Column:
    """Remove trailing blanks only, as a fixed-width CHAR column reads back unpadded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def concat_label(left: Column | str, right: Column | str, sep: str = " - ") -> Column:
    """``trim(left) || sep || trim(right)``; null when either side is null."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.concat(F.trim(lc), F.lit(sep), F.trim(rc))


def date_key(col: Column | str) -> Column:
    """A timestamp's calendar day as ``yyyy-MM-dd`` text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")
