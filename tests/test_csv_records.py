"""Tests that no CSV record is lost or corrupted across input splits. Malformed files are synthetic."""

import csv
import io
import random
from collections import Counter

import pytest

from basketlens.jobs.incremental import start_ledger
from basketlens.jobs.scoring import score_lines
from basketlens.sources.transactions import TransactionSource
from tests.awkward_data import HEADER
from tests.support import collect_multiset, session_settings

UNCLOSED_QUOTE_LINE = '10,K,"MUG,2,3/7/2024 9:05,1.5,7,X'
TOO_MANY_FIELDS_LINE = "10,K,MUG,2,3/7/2024 9:05,1,50,7,X"
TOO_FEW_FIELDS_LINE = "10,K,MUG,2"
INVALID_NUMBER_LINE = '10,K,MUG,2,3/7/2024 9:05,"1,50",7,X'


def sale(number, description="MUG"):
    return f"{number},K,{description},2,3/7/2024 9:05,1.5,7,X"


def write_malformed_files(data_dir):
    """Write CSV files containing malformed records and return the expected rows as a multiset.

    Valid records are (invoice, description, country); invalid ones are (error, raw text, file stem).
    """
    cases_by_file = {
        "unclosed": {UNCLOSED_QUOTE_LINE: "malformed"},
        "twice": {
            UNCLOSED_QUOTE_LINE: "malformed",
            sale(11, "ok"): "ok",
            UNCLOSED_QUOTE_LINE + " ": "malformed",
        },
        "fields": {
            TOO_MANY_FIELDS_LINE: "malformed",
            TOO_FEW_FIELDS_LINE: "malformed",
            INVALID_NUMBER_LINE: "bad_number",
        },
        "quotes": {sale(11, '12" PLATE'): '12" PLATE', sale(11, '"A"B'): "malformed"},
        "breaks": {
            sale(11, '"A\r\nB"'): "A\r\nB",
            sale(11, '"\n\n""\n' + sale(12) * 40 + '\n"'): '\n\n"\n'
            + sale(12) * 40
            + "\n",
        },
    }
    expected = Counter()
    for name, records in cases_by_file.items():
        lines = [
            HEADER,
            *map(sale, range(10)),
            *records,
            "",
            *map(sale, range(20, 120)),
        ]
        text = "".join(line + ("\r\n", "\n")[i % 2] for i, line in enumerate(lines))
        (data_dir / f"{name}.csv").write_bytes(text.encode())
        expected.update(
            (str(invoice_no), "MUG", "X")
            for invoice_no in (*range(10), *range(20, 120))
        )
        for record, result in records.items():
            is_invalid = result in ("malformed", "bad_number")
            expected[(result, record, name) if is_invalid else ("11", result, "X")] += 1
    return expected


@pytest.mark.parametrize("split_size", ["128m", "700"])
def test_every_record_is_parsed_or_flagged_invalid(spark, tmp_path, split_size):
    expected = write_malformed_files(tmp_path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        records_df = TransactionSource(str(tmp_path)).read_with_faults(spark)
        actual_df = records_df.selectExpr(
            "coalesce(record_fault, invoice_no)",
            "coalesce(record_text, description)",
            "coalesce(regexp_extract(record_file, '([a-z_]+).csv$'), country)",
        )
        assert collect_multiset(actual_df) == expected


def test_quotes_commas_and_newlines_round_trip_with_small_splits(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    values = [
        "".join(rng.choices('",\n\r a#\\', k=rng.randint(1, 4))) for _ in range(1800)
    ]
    rows = [values[i : i + 3] for i in range(0, len(values), 3)]
    csv.writer(buffer).writerows([["a", "b", "c"], *rows])
    (tmp_path / "in.csv").write_bytes(buffer.getvalue().encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual_df = TransactionSource(str(tmp_path)).read(spark, required=())
        assert collect_multiset(actual_df) == Counter(map(tuple, rows))


def test_jobs_account_for_every_record(spark, tmp_path):
    (tmp_path / "in").mkdir()
    expected = write_malformed_files(tmp_path / "in")
    expected_errors = {record[:2] for record in expected if record[2] != "X"}
    source = TransactionSource(str(tmp_path / "in"))

    store = score_lines(spark, source, str(tmp_path / "scored"))
    assert (
        set(store.latest("quarantine").select("reason", "record_text").collect())
        == expected_errors
    )
    assert store.latest("scored_lines").count() == sum(
        record[2] == "X" for record in expected
    )

    unreadable_df = start_ledger(spark, source, str(tmp_path / "ledger")).latest(
        "unreadable"
    )
    assert (
        set(unreadable_df.select("record_fault", "record_text").collect())
        == expected_errors
    )


def test_read_without_quarantine_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n".join([HEADER, sale(1), TOO_MANY_FIELDS_LINE]))
    with pytest.raises(Exception, match="Malformed record in .*in.csv: 10,K,MUG"):
        TransactionSource(str(tmp_path)).read(spark).where("quantity > 0").count()


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(f"{HEADER}\r{sale(1)}".encode())
    with pytest.raises(ValueError, match="LF or CRLF"):
        TransactionSource(str(tmp_path)).read(spark)
