"""Split a historical table into batches by arrival time for replay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from starmill.functions.text import as_column
from starmill.functions.times import time_literal

CUTOFFS = (date(2018, 1, 1), date(2018, 7, 1))


def split_into_batches(
    df: DataFrame,
    arrival_time: Column | str = "captured_at",
    cutoffs: Sequence[date] = CUTOFFS,
) -> list[DataFrame]:
    """Split rows into batches at the cutoffs. Null arrival times go to the last batch."""
    arrival_time = as_column(arrival_time)
    bounds = [time_literal(cutoff) for cutoff in cutoffs]
    return [
        df.filter(arrival_time < bounds[0]),
        *[
            df.filter((arrival_time >= start) & (arrival_time < end))
            for start, end in pairwise(bounds)
        ],
        df.filter((arrival_time >= bounds[-1]) | arrival_time.isNull()),
    ]
