"""Text expressions: full names, timestamp text and month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# three-letter upper-case month names, January first
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first="firstname", last="lastname") -> Column:
    """First name, one space, last name; null if either part is null.

    ``concat`` (not ``concat_ws``) keeps the null, and the parts are not
    trimmed, so stored blanks stay.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def full_name_chr(first="firstname", last="lastname") -> Column:
    """The same name built with the character of code 32 between the parts."""
    return F.concat(_col(first), F.char(F.lit(32)), _col(last))


def timestamp_text(ts="saletime") -> Column:
    """A timestamp without time zone as ``yyyy-MM-dd HH:mm:ss`` text; null stays null.

    Taken from the value's own text form (cut to whole seconds), so the
    session time zone plays no part.
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def month_number(month="month") -> Column:
    """Month number 1..12 from upper-case three-letter month text.

    Trailing blanks of fixed-width text are ignored; anything else (lower
    case, leading blanks, other text, null) gives null.
    """
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(lookup, F.rtrim(_col(month))).cast("int")
