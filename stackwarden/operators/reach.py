"""Filter a large table to the rows affected by a small batch, without shuffling the rest."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from stackwarden.operators.joins import skew_join

MAX_BROADCAST_BYTES = 16 << 20

_SINCE_COLUMN = "_since"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of `df` and add a broadcast hint if it is at most `MAX_BROADCAST_BYTES`."""
    return _with_broadcast_hint(df, df.agg(_estimated_bytes()).first()[0])


class AffectedKeys:
    """The keys affected by a batch and, if `since` is given, the earliest affected time per key.

    The size of the key set is estimated on first use. A small set is broadcast regardless of
    session settings, so tables are filtered as they are scanned. A larger set implies a large
    batch, and uses a regular join.
    """

    def __init__(
        self, batch: DataFrame, *keys: str, since: Column | None = None
    ) -> None:
        start_ts = (lit(None) if since is None else since).cast("timestamp_ntz")
        self._keys = keys
        self._is_timed = since is not None
        self._starts = batch.groupBy(*keys).agg(F.min(start_ts).alias(_SINCE_COLUMN))

    @property
    def earliest(self) -> Column | None:
        """The earliest affected timestamp, as a literal that scans can use to skip older files."""
        return lit(self._measured[1]).cast("timestamp_ntz") if self._is_timed else None

    def within(self, df: DataFrame, time_column: str | None = None) -> DataFrame:
        """Return rows with an affected key, optionally only those at or after its start time."""
        if not (time_column and self._is_timed):
            return skew_join(df, self._touched, self._keys, "left_semi")
        return self._where(df, col(time_column) >= col(_SINCE_COLUMN))

    def before(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return rows with an affected key that predate its start time and so cannot change."""
        return self._where(df, col(time_column) < col(_SINCE_COLUMN))

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        return (
            skew_join(df, self._touched, self._keys)
            .where(condition)
            .drop(_SINCE_COLUMN)
        )

    @property
    def _touched(self) -> DataFrame:
        return _with_broadcast_hint(self._starts, self._measured[0])

    @cached_property
    def _measured(self) -> Row:
        return self._starts.agg(
            _estimated_bytes(), F.min(_SINCE_COLUMN).cast("string")
        ).first()


def _estimated_bytes() -> Column:
    return zeroifnull(F.sum(octet_length(to_json(struct("*")))))


def _with_broadcast_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
