"""String expressions for error messages and partition directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_FOLDER_NAME_PATTERN = r"\A[a-z][a-z0-9_.-]{0,63}\z"
_MAX_READABLE_CHARS = 40


def first_line(text: Column | str) -> Column:
    """Return ``text`` up to the first newline, or the whole string if there is none."""
    return F.substring_index(text, "\n", 1)


def error_signature(text: Column | str) -> Column:
    """Return an error's first line with numbers masked, so recurring errors compare equal."""
    return F.regexp_replace(first_line(text), "[0-9]+", "#")


def folder_label(key: Column) -> Column:
    """Map a string key to a directory name that is valid and distinct on any file system.

    Spark writes null and empty partition values to the same directory and reads both back as null,
    and file systems may limit name length or be case-insensitive. Safe lowercase keys are used as
    is; others become a readable prefix plus a hash. The original key stays in the data files.
    """
    prefix = F.regexp_replace(
        F.lower(F.left(key, F.lit(_MAX_READABLE_CHARS))), "[^a-z0-9_]", "-"
    )
    return (
        F.when(key.isNull(), "~null")
        .when(key.rlike(_SAFE_FOLDER_NAME_PATTERN), key)
        .otherwise(F.concat(prefix, F.lit("~"), F.lower(F.hex(F.xxhash64(key)))))
    )
