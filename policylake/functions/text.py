"""Normalization of manually entered codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_code(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters; ``upper`` would also map long s (U+017F) to S."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
