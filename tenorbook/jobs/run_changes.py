"""Row-level diffs of the reports between two runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, when, xxhash64

from tenorbook.functions.columns import total
from tenorbook.jobs.reports import REPORTS
from tenorbook.operators.sizing import spread, estimate_task_count
from tenorbook.sources.sinks import write_datasets

CHANGE_TYPES = ("added", "removed", "changed")
COMPARED_DECIMALS = 6

_BUCKETS_PER_TASK = 4
_TASKS_PER_SHARE = 2
_TASKS_PER_SLICE = 16


def _bucket_id(field_names: Sequence[str], num_tasks: int) -> Column:
    """Hash the given fields of the `key` struct so that matching rows get the same bucket id.

    A bucket contains many contracts but a single value of every other field, so shuffle data compresses well.
    """
    other_fields = [col("key")[name] for name in field_names if name != "contract_id"]
    num_shards = (
        num_tasks // _TASKS_PER_SLICE + 1
        if other_fields
        else num_tasks * _BUCKETS_PER_TASK
    )
    contract_shard = (
        [pmod(xxhash64("key.contract_id"), num_shards)]
        if "contract_id" in field_names
        else []
    )
    return F.hash(*contract_shard, *other_fields)


def diff_rows(
    previous: DataFrame,
    current: DataFrame,
    key: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that differ, with the `change` type, `old` and `new` values and affected row count (`copies`).

    Rows are matched on `key`, or compared as multisets if no key is given. Comparison is null-safe, and doubles are
    rounded to six decimal places. Both runs share one aggregation. Large inputs are first repartitioned by `key` or the
    sort `order`: matching rows are only colocated after the shuffle, so partial aggregation would fill memory and spill.
    """
    compare_cols = {
        name: F.round(name, COMPARED_DECIMALS) if dtype == "double" else col(name)
        for name, dtype in current.dtypes
    }
    projection = (
        struct(*(compare_cols[name].alias(name) for name in key or compare_cols)).alias(
            "key"
        ),
        struct(*(column.alias(name) for name, column in compare_cols.items())).alias(
            "row"
        ),
    )
    combined = previous.select(*projection, lit(-1).alias("side")).union(
        current.select(*projection, lit(1))
    )
    if (key or order) and (num_tasks := estimate_task_count(combined)):
        # Use more tasks because published reports compress much better than the source exports.
        num_tasks *= _TASKS_PER_SHARE
        partitioned = spread(
            combined.withColumn("cell", _bucket_id(key or order, num_tasks)),
            "cell",
            tasks=num_tasks,
        )
        grouped = partitioned.groupBy("cell", "key")
    else:
        grouped = combined.groupBy("key")
    count_delta = F.sum("side")
    if key:
        old, new = (F.max(when(col("side") == side, col("row"))) for side in (-1, 1))
    else:
        old = when(count_delta < 0, col("key"))
        new = when(count_delta > 0, col("key"))
    change_type = (
        when(count_delta > 0, "added")
        .when(count_delta < 0, "removed")
        .when(old != new, "changed")
    )
    row_count = greatest(F.abs(count_delta), lit(1))
    diff = grouped.agg(
        change_type.alias("change"),
        row_count.alias("copies"),
        old.alias("old"),
        new.alias("new"),
    )
    return diff.dropna(subset="change").drop("cell", "key")


def publish_changes(
    previous: Mapping[str, DataFrame], current: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each report's diff to `output_dir/<name>` and return its counts by change type, including `unchanged`."""
    diffs = {
        name: diff_rows(previous[name], current[name], report.key, report.order)
        for name, report in REPORTS.items()
    }
    published = write_datasets(diffs, output_dir)

    def count_rows(change_type: str) -> Column:
        return total(when(col("change") == change_type, col("copies")))

    def summarize_changes(name: str) -> DataFrame:
        combined = (
            published[name]
            .select("change", "copies")
            .union(current[name].select(lit("present"), lit(1)))
        )
        unchanged = count_rows("present") - count_rows("added") - count_rows("changed")
        counts = [
            count_rows(change_type).alias(change_type) for change_type in CHANGE_TYPES
        ]
        return combined.agg(
            lit(name).alias("report"), *counts, unchanged.alias("unchanged")
        )

    return reduce(DataFrame.unionByName, map(summarize_changes, REPORTS))
