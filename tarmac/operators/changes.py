"""Row-by-row comparison of two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import functions as tf

INSERTED, UPDATED = "inserted", "updated"


def row_changes(before: DataFrame, after: DataFrame, key: str,
                ignored: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    One row per such key: ``key_value``, ``change`` (inserted or updated),
    ``changed_columns`` (ascending, empty for an insertion) and the whole rows
    ``before`` and ``after``. NULL equals NULL, and text compares exactly.
    Differences in the ``ignored`` columns alone are none. Keys are unique in
    both inputs, which share their columns; rows missing in ``after`` stay out.
    """
    compared = sorted(c for c in after.columns if c != key and c not in ignored)
    old = before.select(F.col(key).alias("key_value"),
                        F.struct(*[before[c] for c in after.columns]).alias("before"))
    new = after.select(F.col(key).alias("key_value"), F.struct("*").alias("after"))
    differs = [F.when(tf.null_safe_differs(F.col("before")[c], F.col("after")[c]), F.lit(c))
               for c in compared]
    is_new = F.col("before").isNull()
    return (new.join(old, "key_value", "left")
            .select("key_value", F.when(is_new, INSERTED).otherwise(UPDATED).alias("change"),
                    F.when(is_new, F.array().cast("array<string>"))
                    .otherwise(F.array_compact(F.array(*differs))).alias("changed_columns"),
                    "before", "after")
            .filter((F.col("change") == INSERTED) | (F.size("changed_columns") > 0)))
