"""String helpers with the JVM's text semantics.

``trim`` here strips every character from U+0000 to U+0020 at both ends (Spark's own
``trim`` only strips spaces), and ``split_tokens`` drops trailing empty pieces the way
a JVM string split does while keeping ``''`` as one empty piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JVM trim removes: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def jtrim(col: Column | str) -> Column:
    """Strip U+0000-U+0020 at both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def split_tokens(col: Column | str, pattern: str) -> Column:
    """Split on a regex delimiter, dropping trailing empty pieces.

    ``''`` gives ``['']``; a text made only of delimiters gives ``[]``; a leading
    delimiter gives a leading ``''``; null gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The pieces are bound in a one-element array, so that the text is split once.
    cut = F.transform(F.array(F.split(c, pattern, -1)), without_empty_end)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.element_at(cut, 1))


def without_empty_end(pieces: Column) -> Column:
    """An array of texts up to its last non-empty one."""
    from_end = F.array_position(F.transform(F.reverse(pieces), lambda p: p != ""), True)
    return F.slice(pieces, 1, F.when(from_end > 0, F.size(pieces) + 1 - from_end).otherwise(0).cast("int"))


def is_digits(col: Column, n_min: int, n_max: int | None = None) -> Column:
    """True when the text is ``n_min``..``n_max`` ASCII digits and nothing else."""
    n_max = n_min if n_max is None else n_max
    return col.rlike(f"\\A[0-9]{{{n_min},{n_max}}}\\z")


def plain_int(col: Column) -> Column:
    """Parse a trimmed decimal integer in INT range; anything else is null."""
    t = jtrim(col)
    return F.when(t.rlike("\\A[+-]?[0-9]+\\z"), t.try_cast("int"))
