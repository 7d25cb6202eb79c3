"""Text compared without regard to how it was typed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_text(text) -> Column:
    """The text without spaces at both ends and with A to Z in lower case."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.trim(c), _UPPER, _LOWER)


def plain_code(text) -> Column:
    """The text without spaces at both ends and with a to z in upper case."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.trim(c), _LOWER, _UPPER)
