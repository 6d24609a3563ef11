"""Recover records from review CSV files with malformed quoting.

One unbalanced quote makes a standard CSV reader merge all subsequent records. This parser uses
quotes to find record boundaries only where they are valid: across a whole file if it has no
quoting errors, and otherwise for one correctly quoted record at a time. A well-formed file is
therefore parsed exactly as in the normal load.

The remaining lines are parsed heuristically. A review starts with IDs and ends with two
timestamps, after which any plausible first line starts a new record. This confines corruption to
the affected record.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substring,
    when,
)

from starmill.functions.numbers import parse_integer
from starmill.functions.text import is_not_blank
from starmill.operators.skew import auto_salted_join
from starmill.operators.windows import (
    max_before,
    min_after,
    get_slice_column_if_skewed,
    sum_before,
    with_running,
)
from starmill.schemas import STG_REVIEWS
from starmill.sources.landing import QUOTED_TEXT
from starmill.sources.scratch import materialize

INTACT = "intact"
REPAIRED = "repaired"
LOST = "lost"

_FIELD = rf'("{QUOTED_TEXT}"|[^,"\n]*+)'
_WELL_FORMED_RECORD = r"\A" + ",".join([_FIELD] * len(STG_REVIEWS.columns)) + r"\z"
# Correctly quoted lines: any record's first line, then the start, middle and end of a multiline one.
_VALID_QUOTING = rf'\A(?:{_FIELD},)*+(?:{_FIELD}|"{QUOTED_TEXT})\z'
_MULTILINE_START = rf'\A(?:{_FIELD},){{3,4}}"{QUOTED_TEXT}\z'
_MULTILINE_MIDDLE = rf'\A{QUOTED_TEXT}(?:","{QUOTED_TEXT})?\z'
_MULTILINE_END = rf'\A{QUOTED_TEXT}"(?:,{_FIELD}){{2,3}}\z'

_ID = r'"?[^,"\n]*"?'
_LONG_ID = r' *"? *[\w-]{16,} *"? *'
_STARTS_WITH_IDS = rf"\A(?:{_LONG_ID},{_ID}|{_ID},{_LONG_ID}),"
_POSSIBLE_RECORD_START = rf'\A{_ID},{_ID},"? *[^," ]{{0,10}} *"?,'
_TIMESTAMP_LIKE = r' *\d+[-/]\d+[-/]\d+[^,"\n]*'
_TIMESTAMP_FIELD = rf'("?(?:{_TIMESTAMP_LIKE}| *)"?)'
_SCORE = r'("[^"\n]*"|[^,\n]*)'
_TITLE = rf'("{QUOTED_TEXT}"|"[^"\n]*(?=,")|"[^\n]*?(?<!\\)"|"[^"\n]*|[^,\n]*)'
_LENIENT_RECORD = rf"(?s)\A({_ID}),({_ID}),{_SCORE},{_TITLE},(.*),{_TIMESTAMP_FIELD},{_TIMESTAMP_FIELD}\z"
_ENDS_WITH_TIMESTAMP = rf',"?{_TIMESTAMP_LIKE}"?\z'


def recover_reviews(lines: DataFrame) -> DataFrame:
    """Parse reviews from physical lines ``(file_name, line_no, line_text)``.

    Returns one row per record with its file name, first line number, fields and ``outcome``
    (intact, repaired or lost). Lost records have null fields but keep their raw text in ``record``
    for manual inspection. Lines that cannot be assembled into a record are each reported as lost.
    """
    record = col("record")
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",{_FIELD}"))
    records_df = _assemble_records(lines).withColumns(
        {"intact": record.rlike(_WELL_FORMED_RECORD), "written": raw_fields}
    )

    def parse_field(position: int) -> Column:
        strict_value = _unquote_field(get("written", position - 1))
        lenient_value = _repair_field_quoting(
            regexp_extract(record, _LENIENT_RECORD, position)
        )
        return when(col("intact"), strict_value).otherwise(lenient_value)

    fields = {
        column: parse_field(position)
        for position, column in enumerate(STG_REVIEWS.columns, start=1)
    }
    score = parse_integer("review_score")
    is_repairable = record.rlike(_LENIENT_RECORD) & ~col(
        "review_comment_message"
    ).rlike(_ENDS_WITH_TIMESTAMP)
    outcome = (
        when(is_not_blank("review_score") & score.isNull(), LOST)
        .when(col("intact"), INTACT)
        .when(is_repairable, REPAIRED)
        .otherwise(LOST)
    )
    is_parsed = col("outcome") != LOST
    values = {column: nullif(column, lit("")) for column in fields} | {
        "review_score": score
    }
    return (
        records_df.withColumns(fields)
        .withColumn("outcome", outcome)
        .select(
            "file_name",
            "line_no",
            *[when(is_parsed, value).alias(column) for column, value in values.items()],
            "outcome",
            when(~is_parsed, record).alias("record"),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Detect record boundaries and concatenate the physical lines of each record."""
    with_running_aggs = partial(
        with_running,
        group=["file_name"],
        order=["line_no"],
        slice_by=get_slice_column_if_skewed(
            lines, "file_name", shiftright("line_no", 16)
        ),
    )
    text = col("text")
    has_valid_quoting = col("file_is_sound")
    has_ids = text.rlike(_STARTS_WITH_IDS)
    is_full_record = text.rlike(_WELL_FORMED_RECORD) & (has_valid_quoting | has_ids)
    is_record_end = ~col("goes_on") & (
        col("inside") | is_full_record | _ends_with_timestamps(text)
    )
    previous_line = max_before(expr("IF(text != '', struct(line_no, ends), NULL)"))
    follows_header = expr("nvl(before.line_no, header_line) = header_line")
    starts_next_record = col("before.ends") & text.rlike(_POSSIBLE_RECORD_START)
    is_record_start = expr("NOT inside AND text != ''") & (
        follows_header | starts_next_record | has_ids | is_full_record | col("goes_on")
    )
    flagged_df = with_running_aggs(
        _with_quote_state(lines, with_running_aggs).withColumn("ends", is_record_end),
        before=previous_line,
    )
    selected_columns = ("file_name", "line_no", "text", "header_line", "ends")
    boundaries_df = with_running_aggs(
        materialize(
            flagged_df.select(*selected_columns, is_record_start.alias("starts"))
        ),
        last_start=max_before(expr("IF(starts, line_no, NULL)")),
        upcoming=min_after(expr("IF(starts OR ends, struct(line_no, starts), NULL)")),
    )
    continues_record = "NOT starts AND (ends OR NOT upcoming.starts)"
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, text))).text"
    return (
        boundaries_df.withColumn(
            "first_line", expr(f"IF({continues_record}, last_start, line_no)")
        )
        .filter("first_line > header_line")
        .groupBy("file_name", "first_line")
        .agg(expr(rf"array_join({sorted_lines_expr}, '\n') AS record"))
        .filter("record != ''")
        .withColumnRenamed("first_line", "line_no")
    )


def _with_quote_state(lines: DataFrame, with_running_aggs: partial) -> DataFrame:
    """Flag lines that start (``inside``) or end (``goes_on``) within a validly quoted field."""
    text = col("text")
    has_ids = text.rlike(_STARTS_WITH_IDS)
    has_timestamps = _ends_with_timestamps(text)
    # A complete record embedded in a review comment does not terminate the quoted field.
    is_terminator = ~text.rlike(_MULTILINE_MIDDLE) | (has_timestamps & ~has_ids)
    terminator = when(
        is_terminator, struct("line_no", text.rlike(_MULTILINE_END).alias("closes"))
    )
    quote_counts_df = with_running_aggs(
        lines.withColumn("text", regexp_replace("line_text", r"\A\x{FEFF}|\r\z", ""))
        .withColumn("n_quotes", regexp_count(text, lit('"')))
        .select("file_name", "line_no", "text", "n_quotes"),
        quotes_before=sum_before("n_quotes"),
        interruption=min_after(terminator),
    )
    starts_in_quotes = col("quotes_before") % 2 == 1
    opens_multiline = (
        has_ids
        & text.rlike(_MULTILINE_START)
        & ~has_timestamps
        & col("interruption.closes")
    )
    quote_columns = {
        "is_sound": when(starts_in_quotes, concat(lit('"'), text))
        .otherwise(text)
        .rlike(_VALID_QUOTING),
        "runs_to": when(opens_multiline, col("interruption.line_no")),
    }
    quote_counts_df = materialize(
        quote_counts_df.withColumns(quote_columns).drop("interruption")
    )
    file_stats_df = quote_counts_df.groupBy("file_name").agg(
        expr("every(is_sound) AND sum(n_quotes) % 2 = 0 AS file_is_sound"),
        expr("min(IF(text != '', line_no, NULL)) AS header_line"),
    )
    spans_df = with_running_aggs(quote_counts_df, covered_to=max_before("runs_to"))
    return auto_salted_join(
        spans_df, materialize(file_stats_df), "file_name", "line_no"
    ).selectExpr(
        *("file_name", "line_no", "text", "header_line", "file_is_sound"),
        "IF(file_is_sound, quotes_before % 2 = 1, covered_to >= line_no) IS TRUE AS inside",
        "IF(file_is_sound, (quotes_before + n_quotes) % 2 = 1, "
        "greatest(covered_to, runs_to) > line_no) IS TRUE AS goes_on",
    )


def _ends_with_timestamps(text: Column) -> Column:
    return text.rlike(rf",{_TIMESTAMP_FIELD},{_TIMESTAMP_FIELD}\z") & ~text.endswith(
        ',"'
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _repair_field_quoting(field: Column) -> Column:
    """Unquote a field that starts with a quote, unescaping doubled and backslash-escaped quotes.

    A doubled backslash is unescaped only if the field also contains a backslash-escaped quote.
    """
    quote_pattern = r'\A"|\\(")(?!\z)|"(")|"\z'
    backslash_unescaped = regexp_replace(field, quote_pattern + r"|\\(\\)", "$1$2$3")
    return (
        when(~field.startswith('"'), field)
        .when(field.rlike(r'\\"(?!\z)'), backslash_unescaped)
        .otherwise(regexp_replace(field, quote_pattern, "$1$2"))
    )
