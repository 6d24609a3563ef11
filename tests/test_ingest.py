"""CSV files round-trip exactly, regardless of quoting, line endings or file splitting."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, regexp_replace

from starmill.operators.reconcile import ReconciliationError
from starmill.schemas import CSV_LINES, STG_ITEMS, STG_REVIEWS, STG_SELLERS
from starmill.session import changed_settings
from starmill.sources import ingest, recovery
from starmill.sources.landing import LandingZone, write_landing_files
from starmill.sources.store import Store
from tests.support import to_multiset, create_df, item, run_sql

# Synthetic review comments that cover CSV parsing edge cases.
COMMENTS = [
    "bom",
    'dito "ok", mas',
    "a\n\nb\n",
    "fim \\",
    '"',
    "# 📦",
    "x\n" * 30,
    None,
    " ",
]
REVIEWS = [
    (
        f"{n:032x}",
        f"{n + 1:032x}",
        n % 7,
        None,
        COMMENTS[n % len(COMMENTS)],
        "2018-01-02",
        None,
    )
    for n in range(60)
]


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([STG_REVIEWS.columns, *rows])
    return buffer.getvalue()


def create_csv_lines_df(spark, text: str):
    lines = enumerate(text.split("\n")[:-1], start=1)
    return create_df(
        spark, CSV_LINES, [("order_reviews", "a b.csv", n, line) for n, line in lines]
    )


def run_ingest(landing: LandingZone, dataset: str):
    with Store(landing.spark).load() as load:
        ingest.land_dataset(load, landing, dataset)
    return load


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_reviews(spark, tmp_path, quoting, line_end):
    text = to_csv_text(REVIEWS, quoting=quoting, lineterminator="\n").replace(
        "\n", line_end
    )
    (tmp_path / "shop_order_reviews.csv").write_bytes(text.encode("utf-8-sig"))
    load = run_ingest(LandingZone(spark, str(tmp_path)), "order_reviews")
    assert to_multiset(load.read(STG_REVIEWS)) == to_multiset(REVIEWS)


def assert_reads_as_one_file(landing: LandingZone, text: str) -> None:
    assert to_multiset(
        run_ingest(landing, "order_reviews").read(STG_REVIEWS)
    ) == to_multiset(REVIEWS)
    (audit,) = ingest.audit_files(landing).collect()
    assert (audit.file_name, audit.n_lines) == ("a b.csv", text.count("\n"))
    assert audit.n_records == audit.n_loaded == len(REVIEWS)


def test_long_file_is_written_as_parts_with_complete_records(spark, tmp_path):
    text = to_csv_text(REVIEWS)
    landing = write_landing_files(
        create_csv_lines_df(spark, text), str(tmp_path), lines_per_part=20
    )
    assert len(list(Path(landing.folder).glob("*/part=*"))) > 5
    assert_reads_as_one_file(landing, text)


def test_large_file_is_split_at_record_boundaries(spark, tmp_path):
    text = to_csv_text(REVIEWS)
    (tmp_path / "order_reviews").mkdir()
    (tmp_path / "order_reviews" / "a b.csv").write_bytes(text.encode())
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        landing = LandingZone(spark, str(tmp_path)).cut_large_files(max_file_bytes=1000)
    assert landing.files().count() > 5
    assert_reads_as_one_file(landing, text)


@pytest.mark.parametrize("lines_per_part", [1, 7])
def test_malformed_quotes_parse_identically_in_split_and_unsplit_files(
    spark, tmp_path, lines_per_part
):
    # Synthetic fields with misplaced quotes; the last one is unterminated.
    malformed_fields = [
        'tela de 5" ok',
        '"a 5" tela"',
        '"fim" "x',
        ' "solta',
        'a"",b"',
        '"a\nb" c"',
        '"sem',
    ]
    valid_chunks = [
        to_csv_text(REVIEWS[7 * n : 7 * n + 7]).partition("\n")[2]
        for n in range(len(malformed_fields))
    ]
    text = "header\n" + "".join(
        f"{chunk}r,o,1,,{field},,\n"
        for field, chunk in zip(malformed_fields, valid_chunks)
    )

    def write_and_ingest(subdir: str, **options) -> list:
        landing = write_landing_files(
            create_csv_lines_df(spark, text), f"{tmp_path}/{subdir}", **options
        )
        load = run_ingest(landing, "order_reviews")
        return [
            to_multiset(load.read(table))
            for table in (STG_REVIEWS, ingest.QUARANTINE_TABLES["order_reviews"])
        ]

    unsplit = write_and_ingest("whole")
    assert (
        to_multiset(REVIEWS[:49]) <= unsplit[0]
        and write_and_ingest("cut", lines_per_part=lines_per_part) == unsplit
    )


def test_every_csv_in_mixed_directory_is_loaded_or_reported(spark, tmp_path):
    file_names = [
        "sellers/a.csv",
        "sellers/_b.csv",
        "dataset=sellers/c.csv",
        "shop_sellers_2019.csv",
    ]
    for index, file_name in enumerate(
        [*file_names, "maps.csv", "old/sellers.csv", "sellers/.a.txt"]
    ):
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_text(f"header\ns{index},,,\n")
    landing = LandingZone(spark, str(tmp_path))
    load = run_ingest(landing, "sellers")
    assert to_multiset(load.read(STG_SELLERS).select("seller_id")) == to_multiset(
        [("s0",), ("s2",), ("s3",)]
    )
    with pytest.warns(UserWarning, match="3 CSV file"):
        ingest.report_unread_files(load, landing)
    assert dict(load.read(ingest.UNREAD_FILES).collect()) == {
        "maps.csv": "no_dataset",
        "old/sellers.csv": "no_dataset",
        "sellers/_b.csv": "hidden_name",
    }
    with pytest.raises(ReconciliationError):
        ingest.report_unread_files(load, landing, strict=True)


def test_very_wide_records_are_quarantined(spark, tmp_path):
    wide_records = ["," * 25_000, ("," * 9000 + '"a\nb"') * 30]
    (tmp_path / "sellers.csv").write_text("\n".join(["header", *wide_records, "s1,,,"]))
    load = run_ingest(LandingZone(spark, str(tmp_path)), "sellers")
    assert to_multiset(load.read(STG_SELLERS)) == to_multiset(
        [("s1", None, None, None)]
    )
    assert to_multiset(
        load.read(ingest.QUARANTINE_TABLES["sellers"]).select("reason")
    ) == {("bad_width",): 2}


def test_long_file_name_is_preserved(spark, tmp_path):
    file_name = "отзывы" * 20 + ".csv"
    lines_df = create_csv_lines_df(spark, to_csv_text(REVIEWS)).withColumn(
        "file_name", lit(file_name)
    )
    landing = write_landing_files(lines_df, str(tmp_path)).cut_large_files(
        max_file_bytes=1000
    )
    assert to_multiset(ingest.audit_files(landing).select("file_name", "n_loaded")) == {
        (file_name, 60): 1
    }


def test_quarantined_records_include_file_name_reason_and_raw_text(spark, tmp_path):
    records = ["o1,1,p1,s1,,10.00,1.00", "o2,1,p1", 'o3,1,p1,s1,,"12,50",1.00']
    (tmp_path / "order_items.csv").write_text("\n".join(["any header", *records]))
    load = run_ingest(LandingZone(spark, str(tmp_path)), "order_items")
    assert to_multiset(load.read(STG_ITEMS)) == to_multiset([item("o1")])
    assert to_multiset(
        load.read(ingest.QUARANTINE_TABLES["order_items"])
    ) == to_multiset(
        ("order_items.csv", *reject)
        for reject in zip(["bad_width", "bad_number"], records[1:])
    )


def test_recovery_leaves_well_formed_records_unchanged(spark):
    embedded_record = f"{'a' * 32},{'b' * 32},5,,bom,2018-01-02,2018-01-03"
    comments = [
        "x\nruim,pessimo,1,estrela",
        f"x\n{embedded_record}\ny",
        "x,2018-01-02,2018-01-03\ny",
        None,
    ]
    ids = [" " + "c" * 32, "r 1", None]
    reviews = REVIEWS + [
        (review_id, "o", None, "t\nu", comment, "n/d", None)
        for review_id in ids
        for comment in comments
    ]
    recovered_df = recovery.recover_reviews(
        create_csv_lines_df(spark, to_csv_text(reviews))
    )
    expected = [(*review, recovery.INTACT) for review in reviews]
    assert to_multiset(
        recovered_df.select(*STG_REVIEWS.columns, "outcome")
    ) == to_multiset(expected)


def test_corrupt_record_does_not_affect_adjacent_records(spark):
    # Comments with deliberately malformed quoting, mapped to their intended values.
    repairs = {
        '"never closed, alas': "never closed, alas",
        r'"said \"no\", then ""yes"""': 'said "no", then "yes"',
        '"a 5" screen"': 'a 5" screen',
        '"two\nlines': "two\nlines",
        "bare, comma": "bare, comma",
        "asked,2018-01-02,2018-01-03\nno answer": "asked,2018-01-02,2018-01-03\nno answer",
    }
    ids = f"{'a' * 32},{'b' * 32}"
    timestamps = "2018-01-02,2018-01-03 10:00:00"
    records = [
        f"{ids},5,,{comment},{timestamps}\n r 1,o,1,,fine,{timestamps}\n"
        for comment in repairs
    ]
    csv_like_comment = f"see\nruim,pessimo,1,estrela\n{ids},1,,fine,{timestamps}\nabove"
    text = (
        "header\n"
        + "".join(records)
        + f'{ids},5,,"{csv_like_comment}",{timestamps}\n{ids},5,,"cut off\n'
    )
    recovered_df = recovery.recover_reviews(create_csv_lines_df(spark, text))
    assert to_multiset(
        recovered_df.select("review_comment_message", "outcome", "record")
    ) == to_multiset(
        [
            *[(repaired, recovery.REPAIRED, None) for repaired in repairs.values()],
            *[("fine", recovery.INTACT, None)] * len(repairs),
            (csv_like_comment, recovery.INTACT, None),
            (None, recovery.LOST, f'{ids},5,,"cut off'),
        ]
    )


def test_recovery_restores_nearly_all_records_of_corrupted_sample(spark, large_dir):
    # Inject synthetic corruption: apply one of three quoting faults to three quarters of the lines.
    text_col = col("line_text")
    inner_quote_pattern = r'(?<=[^,"])""'
    variants = array(
        text_col,
        regexp_replace(text_col, inner_quote_pattern, r'\\"'),
        regexp_replace(text_col, inner_quote_pattern, '"'),
        regexp_replace(text_col, r'(?<=[^,"])"(,[^,]*,[^,]*\z)', "$1"),
    )
    lines_df = spark.read.parquet(f"{large_dir}/csv_lines.parquet").filter(
        "dataset = 'order_reviews'"
    )
    corrupted_df = lines_df.withColumn(
        "line_text", variants[pmod(F.hash("file_name", "line_no"), lit(4))]
    )
    recovered_rows = recovery.recover_reviews(corrupted_df).collect()
    original = to_multiset(run_sql("landed_order_reviews", large_dir)[1])
    intact, repaired = (
        to_multiset(
            [row[c] for c in STG_REVIEWS.columns]
            for row in recovered_rows
            if row.outcome == outcome
        )
        for outcome in (recovery.INTACT, recovery.REPAIRED)
    )
    assert repaired.total() >= 0.02 * original.total()
    assert (repaired & original).total() >= 0.95 * repaired.total()
    assert ((intact + repaired) & original).total() >= 0.99 * original.total()
