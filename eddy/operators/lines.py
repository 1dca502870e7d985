"""Parse socket text lines: comma tokens and ``key value`` pairs.

Splitting follows the classic JVM ``String.split`` rule: split at every
separator, then drop empty fields at the end only; an empty line yields one
empty field.  Nothing is trimmed, case-folded or Unicode-normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import int32_value, split_dropping_trailing_empty


def tokens(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comma-separated token with its 0-based ``position`` in the line."""
    return df.select(*keep, F.posexplode(split_dropping_trailing_empty(F.col(line_col), ",")).alias("position", "token"))


def parse_key_values(df: DataFrame, key_name: str, value_name: str, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line ``key value`` with its key and value (null when invalid) and ``valid``.

    Split at every single space (tabs are not separators), drop trailing
    empty fields; valid when at least two fields remain and the second is a
    signed 32-bit integer.  Further fields are ignored.

    The first two fields are all that the rule needs: the second is not a
    number when it is empty, so fields dropped at the end never matter.  Each
    line is split once: its parsed row leaves through a generator, which later
    filters do not cross.
    """
    fields = df.select(*keep, F.split(F.col(line_col), " ", 3).alias("_fields"))
    fields = fields.select(*keep, F.get("_fields", 0).alias("_key"), F.get("_fields", 1).alias("_second"))
    numbers = fields.select(*keep, "_key", int32_value(F.col("_second")).alias("_value"))
    valid = F.col("_value").isNotNull()
    row = F.struct(F.when(valid, F.col("_key")).alias(key_name), F.col("_value").alias(value_name), valid.alias("valid"))
    return numbers.select(*keep, F.inline(F.array(row)))
