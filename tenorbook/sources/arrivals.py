"""Filter and batch a feed by its arrival timestamp, `received_at`."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tenorbook.functions.columns import coalesce_zero

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def filter_received_between(
    feed: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return the rows with `received_at` in `[since, until)`. Pass None to leave either end unbounded."""
    if since:
        feed = feed.filter(col("received_at") >= since)
    return feed.filter(col("received_at") < until) if until else feed


def get_arrival_range(feed: DataFrame) -> tuple[datetime, datetime]:
    """Return the smallest `[since, until)` range covering the feed. The bounds are equal if the feed is empty."""
    micros = unix_micros("received_at")
    since, until = feed.agg(
        coalesce_zero(F.min(micros)), coalesce_zero(F.max(micros) + 1)
    ).first()
    return _EPOCH + since * _MICROSECOND, _EPOCH + until * _MICROSECOND


def get_batch_cutoffs(feed: DataFrame, num_batches: int) -> list[datetime]:
    """Split the arrival range into up to `num_batches` equal intervals and return their exclusive upper bounds."""
    since, until = get_arrival_range(feed)
    return sorted(
        {since + (until - since) * i // num_batches for i in range(num_batches + 1)}
    )[1:]
