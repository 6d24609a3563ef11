"""Parse CSV records into the declared staging schemas and validate each record."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, to_csv, when

from starmill.functions.numbers import parse_amount, parse_integer
from starmill.functions.text import is_not_blank
from starmill.schemas import AMOUNT, DATASETS
from starmill.sources.landing import LandingZone

T = TypeVar("T")

BAD_WIDTH, BAD_NUMBER = "bad_width", "bad_number"

_NUMBER_PARSERS = {"int": parse_integer, AMOUNT: parse_amount}

# Comma-separated UTF-8 with one header row and optional double quotes, escaped by doubling.
# By default, the parser infers the line separator from a file's first line ending and merges
# records when LF and CRLF are mixed. To avoid that, split on LF, strip the CR afterwards, and
# skip CR-only lines as comments.
_CSV_READ_OPTIONS = dict(
    header=True,
    multiLine=True,
    encoding="UTF-8",
    quote='"',
    escape='"',
    lineSep="\n",
    comment="\r",
    mode="PERMISSIVE",
    columnNameOfCorruptRecord="_misfit",
    recursiveFileLookup=True,
)
_OVERFLOW_ERROR_MARKERS = ("univocity", "ArrayIndexOutOfBounds")
_VERBATIM_CSV_OPTIONS = dict(
    escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
)


def run_on_records(
    landing: LandingZone, dataset: str, action: Callable[[DataFrame], T]
) -> T:
    """Run a Spark action on a dataset's parsed records and their validation results.

    The parser fails on a record with more than ``maxColumns`` fields. In that case, scan the
    files for their maximum field count and retry the action with a high enough limit.
    """
    try:
        return action(_read_records(landing, dataset))
    except (Py4JJavaError, PySparkException) as error:
        if not all(marker in str(error) for marker in _OVERFLOW_ERROR_MARKERS):
            raise
    return action(
        _read_records(landing, dataset, maxColumns=landing.max_fields(dataset) + 1)
    )


def _read_records(landing: LandingZone, dataset: str, **options) -> DataFrame:
    schema = ", ".join(
        f"{field} string" for field in [*DATASETS[dataset].columns, "_misfit"]
    )
    reader = landing.spark.read.schema(schema).options(**_CSV_READ_OPTIONS, **options)
    return validate_records(landing.scan(dataset, reader.csv), dataset)


def validate_records(raw_records: DataFrame, dataset: str) -> DataFrame:
    """Cast fields to their declared types and flag invalid records.

    Adds ``file_name``, ``multiline`` and a ``reason`` that is null for valid records. Rejected
    records also keep their text in ``record``. Empty fields become null; other text is preserved.
    """
    table = DATASETS[dataset]
    *leading, last = table.columns
    normalized = raw_records.selectExpr(
        *[rf"replace({column}, '\r\n', '\n') AS {column}" for column in leading],
        rf"nullif(trim(TRAILING '\r' FROM replace({last}, '\r\n', '\n')), '') AS {last}",
        r"trim(BOTH '\r\n' FROM _misfit) AS _misfit",
        "file_path",
        "file_name",
    )
    numbers = {
        column: _NUMBER_PARSERS[dtype](column)
        for column, dtype in table.types.items()
        if dtype in _NUMBER_PARSERS
    }
    parse_failures = [
        is_not_blank(column) & number.isNull() for column, number in numbers.items()
    ]
    reason = when(isnotnull("_misfit"), BAD_WIDTH).when(
        reduce(or_, parse_failures, lit(False)), BAD_NUMBER
    )
    columns_sql = ", ".join(table.columns)
    record_csv = to_csv(expr(f"struct({columns_sql})"), _VERBATIM_CSV_OPTIONS)
    return normalized.withColumn("reason", reason).select(
        "file_path",
        "file_name",
        *[
            numbers[name].alias(name) if name in numbers else name
            for name in table.columns
        ],
        expr(
            rf"contains(coalesce(_misfit, concat_ws('', {columns_sql})), '\n') AS multiline"
        ),
        "reason",
        when(col("reason") == BAD_NUMBER, record_csv)
        .otherwise(col("_misfit"))
        .alias("record"),
    )
