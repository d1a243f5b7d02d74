"""Name cleaning as native column expressions.

Place and commodity names arrive padded with tabs and non-breaking spaces and
in any letter case.  These helpers normalise them without leaving the JVM, so
they stay inside whole-stage code generation on any table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
#: A text whose letter runs are each one upper-case letter and then lower-case
#: letters is already title-cased and needs no re-casing.
_ALREADY_TITLED = "^(?:[^\\p{L}]++|\\p{Lu}\\p{Ll}*+(?!\\p{L}))*+$"
#: ASCII words between single or repeated spaces, with nothing to strip.  ``\\z`` is the very end, ``$`` allows a line break.
_PLAIN_WORDS = "^[A-Za-z]++(?: ++[A-Za-z]++)*+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``trim`` only removes the ASCII space, which leaves the tabs and
    non-breaking spaces that real feeds carry; ``btrim`` with the full set of
    white-space characters needs no regular expression.
    """
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def title_case(c: Column | str) -> Column:
    """Strip, then capitalise every run of letters (any script).

    ``'pepper(red)'`` becomes ``'Pepper(Red)'`` and ``'east APMC'`` becomes
    ``'East Apmc'``.  Spark's ``initcap`` only starts words after spaces, so the
    text is split into letter and non-letter runs, each letter run is
    re-cased, and the runs are joined back.  Plain ASCII words, which most names
    are, need only ``initcap``, and other names that are already title-cased skip the
    split.  NULL stays NULL, empty stays empty.
    """
    c = _col(c)
    s = strip_space(c)
    runs = F.regexp_extract_all(s, F.lit("(\\p{L}+|[^\\p{L}]+)"), 1)
    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike("^\\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.rlike(_PLAIN_WORDS), F.initcap(c)).when(s.rlike(_ALREADY_TITLED), s).otherwise(F.array_join(recased, ""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping."""
    s = strip_space(c)
    return s.isNull() | (s == "")
