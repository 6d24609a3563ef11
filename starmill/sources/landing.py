"""Read delivered CSV files from a landing zone.

Quoted fields may contain line breaks, so Spark cannot split a CSV file across tasks. A file that
is too large for one task is therefore first split into parts at record boundaries. Parts are
stored as ``dataset=<dataset>/part=<start|more>-<number>-<encoded file name>/``. A file name that
is too long for a folder name is replaced by its hash and saved in a lookup table next to the parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    length,
    lit,
    max_by,
    regexp_replace,
    url_decode,
    when,
)

from starmill.operators.joins import lookup_join
from starmill.schemas import DATASETS
from starmill.session import run_concurrently, union_by_name
from starmill.sources.files import HadoopFileSystem, escape_glob
from starmill.sources.scratch import materialize, create_working_folder

LINES_PER_PART = 250_000
MAX_FILE_BYTES = 1 << 30
HIDDEN_NAME = "hidden_name"
NO_DATASET = "no_dataset"
# Matches the contents of a quoted field, including escaped quotes, up to the closing quote.
QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'

# Placeholder header for parts after the first, since readers skip one record per file.
_CONTINUED = "continued"
_FILE_KEY = ["dataset", "file_name"]
_LONG_NAMES_FOLDER = "_long_names"
_ENCODED_NAME = "replace(replace(url_encode(file_name), '*', '%2A'), '%', '~')"
_NAME_IS_LONG = f"length({_ENCODED_NAME}) > 200"
_HASHED_NAME = "sha2(file_name, 256)"
_CSV_NAME_PATTERN = re.compile(r"\.csv(?!.*\.crc$)[^/]*$", re.IGNORECASE)
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|$))|\._COPYING_$")
# Mirrors the CSV parser: a quote opens a field only at the field's start and is literal elsewhere.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A\uFEFF?+(?!\r)(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
)


@dataclass(frozen=True)
class LandingZone:
    """The CSV files under a folder, optionally restricted to the paths per dataset in ``only``.

    A dataset's files can be in a subfolder named after it, directly in the folder with the
    dataset in their name (e.g. ``shop_order_items_2018.csv``), or both.
    """

    spark: SparkSession
    folder: str
    only: Mapping[str, Sequence[str]] | None = None
    parts: LandingZone | None = None
    max_file_bytes: int | None = None

    def paths(self, dataset: str) -> list[str]:
        """Return a dataset's input folders and glob patterns; empty if nothing was delivered."""
        if self.only is not None:
            return [escape_glob(path) for path in self.only.get(dataset, ())]
        fs = HadoopFileSystem(self.spark, self.folder)
        return [
            fs.path(pattern)
            for pattern in _get_path_patterns(dataset)
            if fs.last(pattern)
        ]

    def unread_files(self) -> list[tuple[str, str]]:
        """Return ``(name, reason)`` for CSV files hidden from Spark or matching no dataset."""
        patterns = [
            pattern for dataset in DATASETS for pattern in _get_path_patterns(dataset)
        ]
        skipped_files = []
        for name in filter(
            _CSV_NAME_PATTERN.search, HadoopFileSystem(self.spark, self.folder).walk()
        ):
            if _HIDDEN_PATH_PATTERN.search(name):
                skipped_files.append((name, HIDDEN_NAME))
            elif not any(
                fnmatchcase(name.split("/")[0], pattern) for pattern in patterns
            ):
                skipped_files.append((name, NO_DATASET))
        return sorted(skipped_files)

    def scan(
        self, dataset: str, read_fn: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        """Read a dataset's files, using the parts of any file that was split.

        Adds ``file_path`` (the path that was read) and ``file_name`` (the source file name).
        """
        df = read_fn(self.paths(dataset))
        if self.parts is None:
            return self._named(df, dataset)
        unsplit_df = df.filter(f"_metadata.file_size <= {self.max_file_bytes}")
        return self._named(unsplit_df, dataset).unionByName(
            self.parts.scan(dataset, read_fn)
        )

    def files(self) -> DataFrame:
        """List each stored file's ``dataset``, ``file_name`` and ``length`` without reading it."""

        def list_files(dataset: str) -> DataFrame:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            return self.scan(dataset, reader.load).select("file_name", "length")

        return self.over_datasets(list_files)

    def over_datasets(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Union the results of ``read_fn`` for each ``dataset``, listing files concurrently."""
        datasets = list(self.only or DATASETS)
        dfs = run_concurrently(
            self.spark, [partial(read_fn, dataset) for dataset in datasets]
        )
        return union_by_name(
            df.selectExpr(f"'{dataset}' AS dataset", "*")
            for dataset, df in zip(datasets, dfs, strict=True)
        )

    def lines(self, dataset: str) -> DataFrame:
        """Read a dataset's files as physical lines."""
        return self.scan(dataset, self._read_lines)

    def max_fields(self, dataset: str) -> int:
        """Return an upper bound on the number of fields per record in a dataset's files."""
        line = col("value")
        comma_count = length(line) - length(F.replace(line, lit(",")))
        opens_quote, stays_in_quote = _quote_states(line)
        multiline_commas = when(
            line.contains('"') & (opens_quote | stays_in_quote), comma_count
        ).otherwise(0)
        bounds_df = (
            self.lines(dataset)
            .groupBy("file_path")
            .agg(F.max(comma_count) + F.sum(multiline_commas))
        )
        return (
            1
            + bounds_df.toDF("file_path", "n")
            .selectExpr("zeroifnull(max(n))")
            .first()[0]
        )

    def cut_large_files(self, max_file_bytes: int = MAX_FILE_BYTES) -> LandingZone:
        """Return a landing zone that reads oversized files from parts in a working folder.

        Files are read as plain text, which is splittable. Lines are numbered within each input
        split and materialized immediately so that the numbering stays stable.
        """
        size_filter = f"_metadata.file_size > {max_file_bytes}"
        oversized_df = self.files().filter(f"length > {max_file_bytes}")
        affected_datasets = oversized_df.select("dataset").distinct().collect()
        if not affected_datasets:
            return self

        def read_numbered_lines(dataset: str) -> DataFrame:
            lines = self._read_lines(self.paths(dataset)).filter(size_filter)
            position_exprs = (
                "_metadata.file_block_start block",
                "monotonically_increasing_id() line_no",
            )
            return self._named(lines, dataset, *position_exprs).selectExpr(
                f"'{dataset}' AS dataset",
                "file_name",
                "block",
                "line_no",
                "value AS line_text",
            )

        lines = materialize(
            union_by_name(
                read_numbered_lines(dataset) for (dataset,) in affected_datasets
            )
        )
        parts = _write_parts(
            _align_parts_to_records(lines), create_working_folder(self.spark)
        )
        _write_long_names(oversized_df, parts.folder)
        return replace(self, parts=parts, max_file_bytes=max_file_bytes)

    def _read_lines(self, paths: list[str]) -> DataFrame:
        return self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)

    def _named(self, df: DataFrame, dataset: str, *extra_exprs: str) -> DataFrame:
        df = df.selectExpr("*", "_metadata.file_path", *extra_exprs)
        df = df.withColumn("file_name", _source_file_name(dataset))
        fs = HadoopFileSystem(self.spark, self.folder)
        if not fs.exists(_LONG_NAMES_FOLDER):
            return df
        reader = self.spark.read.schema("file_name string, full_name string")
        long_names_df = reader.parquet(fs.path(_LONG_NAMES_FOLDER)).distinct()
        joined_df = lookup_join(df, long_names_df, "file_name", "left")
        return joined_df.withColumn(
            "file_name", coalesce("full_name", "file_name")
        ).drop("full_name")


def write_landing_files(
    lines: DataFrame,
    folder: str,
    datasets: Collection[str] = tuple(DATASETS),
    lines_per_part: int = LINES_PER_PART,
) -> LandingZone:
    """Reconstruct the source files in ``folder`` from a DataFrame of physical lines."""
    lines = lines.filter(col("dataset").isin(*datasets))
    needs_split = expr(f"any(line_no < 0 OR line_no >= {lines_per_part}) AS is_long")
    files_df = lines.groupBy("file_name").agg(needs_split)
    has_long_files, has_long_names = files_df.selectExpr(
        "any(is_long)", f"any({_NAME_IS_LONG})"
    ).first()
    if has_long_names:
        _write_long_names(files_df, folder)
    if not has_long_files:
        return _write_parts(lines.selectExpr("*", "'start-0' AS part"), folder)
    blocks_df = lines.selectExpr("*", f"line_no DIV {lines_per_part} AS block")
    return _write_parts(_align_parts_to_records(blocks_df), folder)


def is_continuation() -> Column:
    """Return whether ``file_path`` is a continuation part, which has a placeholder header."""
    return col("file_path").contains("/part=more-")


def _get_path_patterns(dataset: str) -> tuple[str, ...]:
    return f"dataset={dataset}", dataset, f"*{dataset.replace('_', '*')}*.csv*"


def _source_file_name(dataset: str) -> Column:
    """Derive the source file name from the part folder, dataset-relative path or base name."""
    part_name_expr = (
        r"regexp_extract(file_path, r'/part=(?:start|more)--?\d+-([^/]*)/[^/]*$', 1)"
    )
    is_part = expr("contains(file_path, '/part=start-')") | is_continuation()
    prefix_pattern = rf"\A(?:.*[/=]{dataset}|.*)/"
    relative_path = regexp_replace(
        expr("replace(file_path, '+', '%2B')"), prefix_pattern, ""
    )
    encoded_name = when(
        is_part, expr(f"replace({part_name_expr}, '~', '%')")
    ).otherwise(relative_path)
    return url_decode(encoded_name)


def _quote_states(line: Column) -> tuple[Column, Column]:
    """Return whether a line ends in a quoted field for each initial state: unquoted, quoted."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN), concat(lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def _accumulate_quote_states(steps: DataFrame, so_far: WindowSpec) -> DataFrame:
    """Compose the ``opens`` and ``stays_open`` state transitions cumulatively over a window.

    Each transition preserves the quote state, toggles it, or resets it to a fixed value. The
    result therefore depends only on the last reset and the parity of the toggles since then.
    """
    toggle_parity = count_if(expr("opens AND NOT stays_open")).over(so_far) % 2 == 1
    last_reset = last(
        expr("IF(opens = stays_open, opens != swapped, NULL)"), True
    ).over(so_far)
    state_columns = {
        "opens": expr("nvl(settled, false) != swapped"),
        "stays_open": expr("nvl(settled, true) != swapped"),
    }
    return (
        steps.withColumn("swapped", toggle_parity)
        .withColumn("settled", last_reset)
        .withColumns(state_columns)
    )


def _align_parts_to_records(lines: DataFrame) -> DataFrame:
    """Convert each ``block`` of consecutive lines into a ``part`` of complete records.

    Each block's final quote state is computed for both initial states, then propagated across
    blocks. If a block starts mid-record, those lines move to the part where the record began.
    """
    state_columns = dict(zip(("opens", "stays_open"), _quote_states(col("line_text"))))
    quoted_lines_df = lines.filter(col("line_text").contains('"')).withColumns(
        state_columns
    )
    transitions_df = (
        _accumulate_quote_states(
            quoted_lines_df, Window.partitionBy(*_FILE_KEY, "block").orderBy("line_no")
        )
        .groupBy(*_FILE_KEY, "block")
        .agg(
            *[max_by(column, "line_no").alias(column) for column in state_columns],
            expr("min(IF(stays_open, NULL, line_no)) AS closing_line"),
        )
    )
    block_window = Window.partitionBy(*_FILE_KEY).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    record_start_part = expr("IF(starts_inside AND closing_line IS NULL, NULL, part)")
    blocks_df = materialize(
        lines.groupBy(*_FILE_KEY, "block")
        .agg(expr(r"any(line_text RLIKE r'\A\uFEFF?+[^\r]') AS has_text"))
        .join(transitions_df, [*_FILE_KEY, "block"], "left")
        .fillna({"opens": False, "stays_open": True})
        .transform(_accumulate_quote_states, block_window)
        .withColumn("starts_inside", lag("opens", default=False).over(block_window))
        .withColumn("after_header", F.max("has_text").over(preceding_window))
        .withColumn("part", expr("concat(IF(after_header, 'more-', 'start-'), block)"))
        .withColumn("begun_in", last(record_start_part, True).over(preceding_window))
    )
    continues_record = (
        "starts_inside AND (closing_line IS NULL OR line_no <= closing_line)"
    )
    aligned_df = lines.join(blocks_df, [*_FILE_KEY, "block"], "left").selectExpr(
        *_FILE_KEY,
        f"IF({continues_record}, begun_in, part) AS part",
        "block",
        "line_no",
        "line_text",
    )
    continuation_parts_df = blocks_df.filter("after_header").select(*_FILE_KEY, "part")
    return union_by_name(
        [aligned_df, continuation_parts_df.withColumn("line_text", lit(_CONTINUED))]
    )


def _write_parts(lines: DataFrame, folder: str) -> LandingZone:
    """Write one file per part. Spark names output files, so the folder encodes the source name."""
    name_expr = f"IF({_NAME_IS_LONG}, {_HASHED_NAME}, {_ENCODED_NAME})"
    sort_columns = [
        column for column in ("block", "line_no") if column in lines.columns
    ]
    (
        lines.withColumn("part", expr(f"concat(part, '-', {name_expr})"))
        .repartition("dataset", "part")
        .sortWithinPartitions("dataset", "part", *sort_columns)
        .select("dataset", "part", "line_text")
        .write.mode("append")
        .partitionBy("dataset", "part")
        .text(folder)
    )
    return LandingZone(lines.sparkSession, folder)


def _write_long_names(files_df: DataFrame, folder: str) -> None:
    long_names_df = files_df.filter(_NAME_IS_LONG).selectExpr(_HASHED_NAME, "file_name")
    if not long_names_df.isEmpty():
        long_names_df.toDF("file_name", "full_name").write.mode("append").parquet(
            f"{folder}/{_LONG_NAMES_FOLDER}"
        )
