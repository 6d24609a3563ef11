"""As-of join: match each row to the version of its key in effect at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from starmill.functions.times import hour_number
from starmill.operators.skew import hot_keys, salted_join
from starmill.operators.windows import (
    max_before,
    get_slice_column_if_skewed,
    with_running,
)
from starmill.session import union_by_name


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to the latest version of its key at or before its ``time_col``.

    A version with a null timestamp is effective from the start. A range join would compare every
    row of a key with all its versions, so both inputs are instead unioned into one timeline where
    each row takes the latest preceding version. With a hot key, the timeline is partitioned by
    hour and lookups are deduplicated by key and timestamp. Both inputs are read more than once,
    so they should be materialised.
    """
    value_cols = [
        column for column in versions.columns if column not in (key, time_col)
    ]
    version_starts = versions.select(
        key, time_col, struct(time_col, *value_cols).alias("_version")
    )
    slice_by = get_slice_column_if_skewed(
        union_by_name([df, version_starts]), key, hour_number(time_col)
    )

    def resolve_versions(probe_df: DataFrame) -> DataFrame:
        timeline = union_by_name([probe_df, version_starts]).withColumn(
            "_is_probe", isnull("_version")
        )
        order_cols = [time_col, "_is_probe"]
        return (
            with_running(
                timeline, [key], order_cols, slice_by, _latest=max_before("_version")
            )
            .filter("_is_probe")
            .select(*probe_df.columns, *[f"_latest.{column}" for column in value_cols])
        )

    if slice_by is None:
        return resolve_versions(df)
    join_key = struct(key, time_col).alias("_instant")
    lookup_df = resolve_versions(df.select(key, time_col).distinct()).select(
        join_key, *value_cols
    )
    skewed_keys = hot_keys(df.select(join_key))
    joined = salted_join(
        df.select("*", join_key), lookup_df, "_instant", skewed_keys, df.columns
    )
    return joined.drop("_instant")
