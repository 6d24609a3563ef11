"""Extract the main text of web pages by removing site template boilerplate.

Pages on the same host that are adjacent in URL path order usually share a template. Each page is
diffed against its nearest such neighbour using the longest common subsequence (LCS) of their
lines, and the matching lines are removed.

A host may also mix templates under one path, such as after a redesign or on a blog platform, so
each page is also paired with the nearest pages that have the same first and last line.

Markup handles two cases that diffing cannot. Adverts, comments and some menus vary between pages,
so lines marked up as such are removed even if they are not shared. Articles quote and copy each
other, so prose marked up as an article is retained even if it is shared.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    length,
    lower,
    max_by,
    regexp_extract,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from starmill.llm.frames import to_valid_text, with_computed_columns
from starmill.llm.html_lines import ARTICLE, PAGE, Line, extract_lines
from starmill.operators.skew import hot_keys, salted_join
from starmill.operators.windows import (
    SLICE,
    max_before,
    min_after,
    with_range_slices,
    with_running,
)

# Captures a URL's host (without scheme, user, "www." or port) and its path with the query string.
_URL = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*/?([^#]*)"
_HASH_BYTES = 4


def extract_text(
    pages: DataFrame, max_shared: float = 0.95, use_markup: bool = True
) -> DataFrame:
    """Replace each page's full ``html`` with its main ``text``, one block per line.

    ``n_shared`` counts the lines matched by diffing. A neighbour sharing more than ``max_shared``
    of a page's text is a near-duplicate and cannot identify the template, so another is used.
    Neighbours with the same first or last line take priority, and a line must match in all equally
    ranked neighbours. With ``use_markup=False``, only diffing removes lines.

    Returns one row per input row, including duplicates. Null or empty pages produce empty text. A
    page has no neighbours if it lacks a ``url`` or is the only page on its host, and pages with the
    same normalised URL are not compared. Other columns are preserved, including nulls, unless an
    output column has the same name.

    Only line hashes are range-partitioned and sorted by URL, so hosts of any size are supported.
    The lines themselves are shuffled once, compressed and stripped of markup.
    """
    keyed_df = pages.select(
        struct("*").dropFields("html", "text", "n_shared").alias("row"),
        concat_ws("/", lower(_url_part(1)), _url_part(2)).alias("address"),
        to_valid_text("html").alias("html"),
    )
    parsed_df = with_computed_columns(
        keyed_df, _extract_compressed_lines, "lines binary", "html"
    ).drop("html")
    hot_urls = hot_keys(keyed_df.select("address"))
    joined_df = salted_join(
        parsed_df,
        _find_neighbour_pages(keyed_df),
        "address",
        hot_urls,
        spread_by=["lines"],
    )
    clean_batch = partial(_remove_boilerplate, max_shared, use_markup)
    texts = with_computed_columns(
        joined_df, clean_batch, "text string, n_shared bigint", "lines", "neighbours"
    )
    return texts.select("row.*", "text", "n_shared")


def find_lcs_indices(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines).intersection(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    a = [lines[i] for i in indices]
    b = [line for line in other_lines if line in common]
    return (
        indices if a == b else [indices[i] for i in _align(np.array(a), np.array(b), 0)]
    )


def _url_part(group_index: int) -> Column:
    return regexp_extract(to_valid_text("url"), _URL, group_index)


def _find_neighbour_pages(df: DataFrame) -> DataFrame:
    """Return the line hashes and path similarity of up to four neighbours for each URL.

    Neighbours are the previous and next pages in two groups: all pages on the same host, and those
    on that host with the same first and last line.
    """
    pages_with_host = df.filter(~col("address").startswith("/"))
    fingerprints = (
        with_computed_columns(
            pages_with_host, _fingerprint_pages, "hashes binary", "html"
        )
        .groupBy("address")
        .agg(max_by("hashes", struct(length("hashes"), "hashes")).alias("hashes"))
    )
    host = substring_index("address", "/", 1)
    fingerprint = struct("address", "hashes")
    boundary_hashes = substring("hashes", 1, _HASH_BYTES), substring(
        "hashes", -_HASH_BYTES, _HASH_BYTES
    )
    group_key = explode(array(xxhash64(host), xxhash64(host, *boundary_hashes)))
    keyed_df = fingerprints.filter("length(hashes) > 0").withColumn("series", group_key)
    adjacent_df = with_running(
        with_range_slices(keyed_df, ["series", "address"]),
        group=["series"],
        order=["address"],
        slice_by=col(SLICE),
        before=max_before(fingerprint),
        after=min_after(fingerprint),
    )

    def build_neighbour_sql(side: str) -> str:
        segment_matches = f"zip_with(split(address, '/'), split({side}.address, '/'), (a, b) -> a <=> b)"
        return f"struct(array_position({segment_matches}, false) AS nearness, {side}.hashes)"

    neighbours = expr(
        f"array({build_neighbour_sql('before')}, {build_neighbour_sql('after')})"
    )
    distinct_neighbours = array_distinct(flatten(collect_list(neighbours)))
    return adjacent_df.groupBy("address").agg(distinct_neighbours.alias("neighbours"))


def _hash_lines(lines: Sequence[Line]) -> list[int]:
    return [zlib.crc32(line.text.encode()) for line in lines]


def _serialize_hashes(hashes: Sequence[int]) -> bytes:
    return np.array(hashes, "<u4").tobytes()


def _fingerprint_pages(pages: pa.Array) -> list[list[bytes]]:
    return [
        [_serialize_hashes(_hash_lines(extract_lines(page.as_py()))) for page in pages]
    ]


def _extract_compressed_lines(pages: pa.Array) -> list[list[bytes]]:
    payloads = (
        json.dumps(extract_lines(page.as_py()), ensure_ascii=False) for page in pages
    )
    return [[zlib.compress(payload.encode()) for payload in payloads]]


def _remove_boilerplate(
    max_shared: float, use_markup: bool, pages: pa.Array, neighbours: pa.Array
) -> tuple:
    texts, n_shared = [], []
    for page, page_neighbours in zip(pages, neighbours):
        lines = [*map(Line._make, json.loads(zlib.decompress(page.as_py())))]
        template_indices = _find_template_lines(
            lines, [n for n in page_neighbours.as_py() or () if n["hashes"]], max_shared
        )
        unmatched_lines = (
            line for i, line in enumerate(lines) if i not in template_indices
        )
        content_lines = (
            _select_content_lines(lines, template_indices)
            if use_markup
            else unmatched_lines
        )
        texts.append("\n".join(line.text for line in content_lines))
        n_shared.append(len(template_indices))
    return texts, n_shared


def _find_template_lines(
    lines: Sequence[Line], neighbours: list[dict], max_shared: float
) -> set[int]:
    """Return the indices of lines shared with the nearest neighbours, skipping near-duplicates."""
    hashes = _hash_lines(lines)
    lengths = [len(line.text) for line in lines]
    first_hash = _serialize_hashes(hashes[:1])
    last_hash = _serialize_hashes(hashes[-1:])

    def get_priority(neighbour: dict) -> tuple[bool, int]:
        other_hashes = neighbour["hashes"]
        return (
            other_hashes.startswith(first_hash) or other_hashes.endswith(last_hash),
            neighbour["nearness"],
        )

    for _, tied_neighbours in groupby(
        sorted(neighbours, key=get_priority, reverse=True), get_priority
    ):
        matches = [
            find_lcs_indices(hashes, np.frombuffer(n["hashes"], "<u4").tolist())
            for n in tied_neighbours
        ]
        valid_matches = [
            lcs
            for lcs in matches
            if sum(lengths[i] for i in lcs) <= max_shared * sum(lengths)
        ]
        if valid_matches:
            return set.intersection(*map(set, valid_matches))
    return set()


def _select_content_lines(
    lines: Sequence[Line], template_indices: set[int]
) -> Iterator[Line]:
    """Yield article prose and non-template, non-link lines from the narrowest content zone."""
    zone = max([PAGE, *(line.zone for line in lines)])
    for i, line in enumerate(lines):
        is_content = i not in template_indices and not line.is_link
        if line.zone == zone and (is_content or (zone == ARTICLE and line.is_prose)):
            yield line


def _align(a: np.ndarray, b: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the LCS indices in ``a``, plus ``offset``, using Hirschberg's linear-space method."""
    if np.array_equal(a, b) or (len(a) == 1 and a[0] in b):
        yield from range(offset, offset + len(a))
    elif len(a) > 1 and len(b):
        mid = len(a) // 2
        split = np.argmax(
            _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        )
        yield from _align(a[:mid], b[:split], offset)
        yield from _align(a[mid:], b[split:], offset + mid)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    for line in a:
        np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == line)), out=row[1:])
    return row
