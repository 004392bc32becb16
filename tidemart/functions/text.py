"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import as_column


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only. Unicode lowercasing would map some non-ASCII letters to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the full text's SHA-256 hash, used as a compact key in shuffles and state."""
    return F.unhex(F.sha2(text, 256).substr(1, 32))


def folder_name(name: Column | str) -> Column:
    """Sanitize a data value for use as a directory name: keep it if it is path-safe, otherwise hash it."""
    name = as_column(name)
    return F.when(name.rlike(r"\A[A-Za-z][\w-]{0,99}\z"), name).otherwise(
        F.sha2(name, 256)
    )
