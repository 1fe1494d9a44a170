"""Normalization of manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters.

    `lower` would make each executor load its Unicode case tables first, which takes seconds.
    """
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
