"""Surrogate values for strings that are not safe to use as directory or file names.

A feed's partition columns may contain arbitrary strings. A value that is empty, too long, non-ASCII
or ends in an underscore (like the names reserved by Hive and Hadoop) is encoded as a tilde followed
by its SHA-256 digest. Tables store the original value in the column `<name>_in_full`.
"""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SURROGATE_MARKER = "~"
_PATH_SAFE_PATTERN = r"[\x01-\x7d]{1,64}(?<!_)"


def is_stand_in(value: object) -> bool:
    """Return whether a stored partition value is a surrogate."""
    return isinstance(value, str) and value.startswith(_SURROGATE_MARKER)


def encode_partition_value(value: str) -> str:
    """Return `value` unchanged if it is path-safe, otherwise its surrogate."""
    if re.fullmatch(_PATH_SAFE_PATTERN, value):
        return value
    return _SURROGATE_MARKER + hashlib.sha256(value.encode()).hexdigest()


def original_column_name(name: str) -> str:
    """Return the name of the column holding the original values for surrogates in `name`."""
    return f"{name}_in_full"


def encode_partition_column(name: str) -> dict[str, Column]:
    """Build expressions for a string column's encoded value and, if different, its original.

    The encoding matches `encode_partition_value`.
    """
    column = F.col(name)
    is_path_safe = column.rlike(rf"\A{_PATH_SAFE_PATTERN}\z")
    encoded = F.when(is_path_safe, column).otherwise(
        F.concat(F.lit(_SURROGATE_MARKER), F.sha2(column, 256))
    )
    return {name: encoded, original_column_name(name): F.when(~is_path_safe, column)}


def restore_original_values(df: DataFrame) -> DataFrame:
    """Replace surrogate partition values with the original values.

    Partitions without surrogates are scanned separately so that they can still be pruned.
    """
    for name in df.columns:
        if original_column_name(name) in df.columns:
            is_surrogate = F.col(name).startswith(_SURROGATE_MARKER)
            restored_df = df.filter(is_surrogate).withColumn(
                name, F.col(original_column_name(name))
            )
            df = (
                df.filter(~is_surrogate)
                .union(restored_df)
                .drop(original_column_name(name))
            )
    return df
