"""Text normalisation for city, state and category names.

Raw exports mix case, pad values with spaces, tabs or no-break spaces and
spell names with apostrophes and hyphens.  The rules here:

* strip removes leading and trailing Unicode white space: ASCII white space
  (space, tab, line feed, vertical tab, form feed, carriage return), the
  Unicode separators (``\\p{Z}``: no-break space, em space, ...), next line
  U+0085 and the information separators U+001C..U+001F;
* title case upper-cases a letter that starts the text or follows any
  non-letter and lower-cases every other letter, so ``são d'oeste`` becomes
  ``São D'Oeste`` and ``mogi-guacu`` becomes ``Mogi-Guacu``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip, as a Java regex character class.
WHITESPACE_CLASS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"

_LEADING_OR_TRAILING = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Split after every non-letter: each piece is a run of letters followed by at
# most one non-letter, so capitalising the first character of each piece is
# exactly "capital after any non-letter".
_AFTER_NON_LETTER = r"(?<=\P{L})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _LEADING_OR_TRAILING, "")


def title_case(c: str | Column) -> Column:
    """Capitalise every letter that starts the text or follows a non-letter.

    Other letters are lower-cased.  Null stays null.
    """
    pieces = F.split(_col(c), _AFTER_NON_LETTER, -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def upper_strip(c: str | Column) -> Column:
    """Upper-case, then strip: the normal form of a state code."""
    return strip_unicode(F.upper(_col(c)))


def title_strip(c: str | Column) -> Column:
    """Title-case, then strip: the normal form of a city name."""
    return strip_unicode(title_case(c))


def category_label(english: str | Column) -> Column:
    """Display name of a category from its English snake_case name.

    A missing name becomes ``unknown``; underscores become spaces, then the
    text is title-cased and stripped (``health_beauty`` -> ``Health Beauty``).
    """
    name = F.coalesce(_col(english), F.lit("unknown"))
    return title_strip(F.translate(name, "_", " "))
