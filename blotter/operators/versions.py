"""Version handling for keyed records that are delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Written as a grouped ``max_by`` rather than a ranking window: the
    aggregate runs a partial step before the shuffle, so exact copies and
    older versions of a hot key collapse on the map side and no single task
    ever receives all versions of that key. Rows equal in key and ``order``
    must be equal in the kept columns (copies); any of them may be returned.

    Only ``columns`` (default: all) are carried, which keeps the shuffle narrow.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    carried = [c for c in columns if c not in keys]
    if order not in carried:
        carried = carried + [order]
    latest = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order))
    out = df.groupBy(*keys).agg(latest.alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried])


def current_reports(reports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of every incident report: its latest delivered version."""
    return latest_per_key(reports, "report_id", "updated_on", columns)
