"""Column expressions for splitting and testing text, all JVM-side.

White space is spelt out as the six ASCII characters space, tab, line feed, carriage return,
form feed and vertical tab: ``\\s`` differs between regex engines and ``trim`` removes only
spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one run of ASCII white space (space, \t, \n, \r, \f, \v).
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"
# The same six characters, for btrim.
WHITESPACE_CHARS = " \t\n\r\f\u000b"
# Java regex for a run of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = "[^a-zA-Z0-9_]+"
# Java regex for a line terminator: CR LF, CR or LF.
LINE_TERMINATOR = "\\r\\n|\\r|\\n"


def split_tokens(text: Column, pattern: str = WHITESPACE_RUN) -> Column:
    """Tokens of ``text`` split on runs of ``pattern``, empty tokens dropped (NULL text: [])."""
    parts = F.split(F.coalesce(text, F.lit("")), pattern)
    return F.filter(parts, lambda t: t != F.lit(""))


def words(text: Column) -> Column:
    """Lower-cased white-space tokens, punctuation kept."""
    return split_tokens(F.lower(text))


def strip(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (including tabs and newlines)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def same_ends(token: Column) -> Column:
    """True for tokens of at least two code points whose first and last code points match."""
    return (F.length(token) >= 2) & (F.substring(token, 1, 1) == F.substring(token, -1, 1))


def replace_marked_span(text: Column, start: str, end: str, replacement: str) -> Column:
    """Replace from the first ``start`` through the first ``end`` when ``end`` begins later."""
    i = F.instr(text, start)
    j = F.instr(text, end)
    hit = (i > 0) & (j > i)
    rewritten = F.concat(F.substring(text, F.lit(1), i - 1), F.lit(replacement),
                         F.substring(text, j + F.lit(len(end)), F.lit(2 ** 31 - 1)))
    return F.when(hit, rewritten).otherwise(text)


def digits_only(c: Column) -> Column:
    """All decimal digits of ``c`` joined; NULL when there are none."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(d != "", d)
