"""White-space handling that matches Python's ``str.strip`` family on ASCII text.

Spark's one-argument ``trim``/``rtrim`` only remove spaces; gene-caller files
may carry tabs and carriage returns, so the ASCII white-space characters are
named explicitly.  Character-set trimming is much cheaper than a regular
expression on every line of a large file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def rstrip_ws(col: Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and other white space."""
    return F.rtrim(col, F.lit(WHITESPACE))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for lines holding nothing but white space."""
    return strip_ws(col) == ""
