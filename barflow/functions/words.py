"""Case-insensitive matching of ASCII keywords.

These helpers avoid Spark's ``lower``, which copies the text and, on its first call in a JVM, blocks
every task for seconds while it builds Unicode tables.
"""

from __future__ import annotations

import re
import string
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import translate


def lowercase_ascii(text: Column) -> Column:
    """Lowercase the characters whose lowercase form is an ASCII letter."""
    uppercase = string.ascii_uppercase + "\N{KELVIN SIGN}"
    return translate(text, uppercase, uppercase.lower())


def equals_keyword(text: Column, keyword: str) -> Column:
    """Check whether ``text`` equals ``keyword``, ignoring case. For short keywords only."""
    case_variants = product(*zip(keyword.lower(), keyword.upper()))
    return text.isin(*map("".join, case_variants))


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword`` as a substring, ignoring case."""
    return text.rlike(f"(?i){re.escape(keyword)}")
