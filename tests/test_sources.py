"""Test transaction sources, scratch tables and the output store. All file contents are synthetic."""

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketlens.parallel import run_concurrently
from basketlens.schema import REPORTING_HEADERS, SCORING_HEADERS, TRANSACTION_COLUMNS
from basketlens.sources import files
from basketlens.sources.scratch import (
    materialize,
    releasing_scratch,
    scratch_scope,
    get_checkpoint_dir,
)
from basketlens.sources.store import Store
from basketlens.sources.transactions import (
    MissingColumnsError,
    TransactionSource,
    write_transactions,
)
from tests.awkward_data import DESCRIPTIONS, HEADER
from tests.support import (
    Line,
    collect_multiset,
    make_invoice_lines_df,
    session_settings,
)


def read_text(spark, directory, *contents, required=REPORTING_HEADERS, **options):
    for i, content in enumerate(contents):
        (directory / f"{i}.csv").write_bytes(content.encode())
    return TransactionSource(str(directory), **options).read(spark, required)


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *DESCRIPTIONS,
        '"',
        '""',
        "#1",
        "a\r\nb",
        "a\rb",
        "\n",
        '\\"',
        "x" * 100_000,
    ]
    rows = [
        Line(text, text, text, country=text, customer_id=2**63 - 1) for text in texts
    ]
    rows += [Line(**{name: None}) for name in Line._fields] + [
        Line(unit_price=0.1 + 0.2)
    ]
    original_df = make_invoice_lines_df(spark, rows).repartition(3)
    write_transactions(original_df, str(tmp_path / "csv"))
    loaded_df = TransactionSource(str(tmp_path / "csv")).read(spark)
    assert loaded_df.dtypes == original_df.dtypes
    assert collect_multiset(loaded_df) == collect_multiset(original_df)


@pytest.mark.parametrize("file_format", ["csv", "csv-lines"])
def test_parses_numbers_and_missing_values_in_spreadsheet_export(
    spark, tmp_path, file_format
):
    lines = [
        "\ufeff" + HEADER,
        "1,K,NA,6.0,soon,NaN,17850.9,",
        "2,K,MUG,2.5,,two,17850.0, X ",
    ]
    df = read_text(spark, tmp_path, "\r\n".join(lines), file_format=file_format)
    first, second = df.collect()
    assert first[:5] == ("1", "K", "NA", 6, "soon") and first[6:] == (17850, None)
    assert math.isnan(first.unit_price)
    assert second == ("2", "K", "MUG", None, None, None, 17850, " X ")


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("description", ['"A, B"', '"A\nB"'])
def test_large_file_is_split_even_with_multiline_values(spark, tmp_path, description):
    lines = [HEADER, *[f"{n},K,{description},2,soon,1.5,7,X" for n in range(500)]]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read_text(spark, tmp_path, "\n".join(lines))
        rows = df.selectExpr("int(invoice_no)", "spark_partition_id()").collect()
    assert sorted(invoice_no for invoice_no, _ in rows) == list(range(500))
    assert len({partition_id for _, partition_id in rows}) > 1


def test_mapping_renames_and_other_columns_pass_through(spark, tmp_path):
    header = (
        ',Account,InvoiceNo,Quantity,InvoiceDate,"Price, net",CustomerID,Year,till.no'
    )
    mapping = {"CustomerID": "Account", "UnitPrice": "Price, net"}
    content = header + "\n0,7,1,2,3/7/2024 9:05,1.5,old,2024,4"
    row = read_text(
        spark, tmp_path, content, mapping=mapping, required=SCORING_HEADERS
    ).first()
    assert row.asDict() == {
        "source_": "0",
        "customer_id": 7,
        "invoice_no": "1",
        "quantity": 2,
        "invoice_date": "3/7/2024 9:05",
        "unit_price": 1.5,
        "CustomerID": "old",
        "source_Year": "2024",
        "till.no": "4",
    }


def test_supports_custom_date_formats_and_type_inference(spark, tmp_path):
    dates = ("10.03.2024 02:30", "31.02.2024 09:00")
    lines = [f"007,K,MUG,2,{date},1.5,7,X,0.15" for date in dates]
    content = "\n".join([HEADER + ",Discount", *lines])
    date_formats = ["yyyy-MM-dd", "dd.MM.yyyy HH:mm"]
    df = read_text(
        spark, tmp_path, content, date_formats=date_formats, infer_types=True
    )
    assert df.select("invoice_no", "invoice_date", "Discount").collect() == [
        ("007", "2024-03-10 02:30:00", 0.15),
        ("007", "31.02.2024 09:00", 0.15),
    ]


def test_duplicate_column_name_resolves_to_first_occurrence(spark, tmp_path):
    df = read_text(spark, tmp_path, HEADER + ",Quantity\n1,K,MUG,2,soon,1.5,7,X,9")
    assert df.columns == [*TRANSACTION_COLUMNS, "source_Quantity"]
    assert df.first().quantity == 2


def test_error_lists_all_missing_columns(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="Quantity, Description, StockCode"
    ) as exc_info:
        read_text(spark, tmp_path, "InvoiceNo,InvoiceDate,UnitPrice,CustomerID\n")
    assert exc_info.value.missing == ["Quantity", "Description", "StockCode"]


def test_only_known_columns_can_be_mapped():
    with pytest.raises(ValueError, match="Cannot map Client"):
        TransactionSource("in.csv", mapping={"Client": "a"})


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    swapped_header = HEADER.replace("InvoiceNo,StockCode", "StockCode,InvoiceNo")
    line = "\n1,K,MUG,2,soon,1.5,7,X"
    with pytest.raises(Exception, match="header does not conform"):
        read_text(spark, tmp_path, HEADER + line, swapped_header + line).collect()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in paths
    )


def exists(table):
    return Path(urlparse(table.inputFiles()[0]).path).exists()


def test_releasing_scratch_retains_only_tables_read_by_result(spark):
    tables = []

    @releasing_scratch
    def materialize_twice():
        tables.append(materialize(spark.range(3)))
        tables.append(materialize(tables[0]))
        return tables[1].where("id > 0")

    with scratch_scope():
        assert materialize_twice().count() == 2 and [*map(exists, tables)] == [
            False,
            True,
        ]
    assert not exists(tables[1])


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_aborted_commit_is_invisible_and_preserves_existing_data(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.write("ids", spark.range(2))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("ids", spark.range(50))
        raise InterruptedError
    assert store.latest("ids").count() == 2

    paths_before = set(Path(tmp_path).rglob("*"))
    with store.commit(reason="retry") as commit:
        commit.write("ids", spark.range(3))
    assert (store.latest("ids").count(), store.appended("ids").count()) == (3, 5)
    assert store.newest("ids").notes == {"reason": "retry"}
    assert paths_before <= set(Path(tmp_path).rglob("*"))


def test_out_of_order_commits_become_visible_on_completion(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as earlier_commit:
        earlier_commit.write("ids", spark.range(2))
        with store.commit() as later_commit:
            later_commit.write("ids", spark.range(3))
        assert Store(spark, tmp_path).appended("ids").count() == 3
    assert store.appended("ids").count() == 5


def add_ids(store, *bounds):
    with store.commit() as commit:
        df = store.spark.range(*bounds).selectExpr("string(id % 2) AS parity", "id")
        commit.write("ids", df, partition_by=["parity"])


def test_compaction_preserves_rows_and_reduces_files_scanned(spark, tmp_path):
    store = Store(spark, tmp_path)
    for start in range(0, 24, 8):
        add_ids(store, start, start + 8)
    before_df = store.appended("ids")
    store.compact("ids")
    store.compact("ids")
    after_df = Store(spark, tmp_path).appended("ids")
    assert after_df.schema == before_df.schema and sorted(after_df.collect()) == sorted(
        before_df.collect()
    )
    assert (len(before_df.inputFiles()), len(after_df.inputFiles())) == (24, 2)

    add_ids(store, 24, 30)
    assert sorted(row.id for row in store.appended("ids").collect()) == list(range(30))
    store.compact("ids")
    assert sorted(row.id for row in store.appended("ids").collect()) == list(range(30))
    assert store.latest("ids.compacted").count() == 6


def test_compaction_skips_aborted_commits_and_preserves_in_flight_commits(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    with pytest.raises(InterruptedError), store.commit() as aborted_commit:
        aborted_commit.write("ids", spark.range(50))
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.compact("ids")
    with store.commit() as earlier_commit:
        earlier_commit.write("ids", spark.range(2))
        with store.commit() as later_commit:
            later_commit.write("ids", spark.range(3))
        store.compact("ids")
        assert store.appended("ids").count() == 3
    assert store.appended("ids").count() == 5
    store.compact("ids")
    assert store.appended("ids").count() == 5


def test_file_operations_per_commit_do_not_grow_with_history(monkeypatch):
    file_contents, calls = {}, []
    fake_operations = {
        "exists": file_contents.__contains__,
        "read_text": file_contents.__getitem__,
        "create_text": file_contents.__setitem__,
        "rename": lambda source, target: file_contents.update(
            {target: file_contents.pop(source)}
        ),
    }

    def record_calls(operation):
        def wrapper(spark, *args):
            calls.append(args)
            return operation(*args)

        return wrapper

    for name, operation in fake_operations.items():
        monkeypatch.setattr(files, name, record_calls(operation))
    store, call_counts = Store(None, "output"), []
    for batch_id in range(1000):
        calls.clear()
        latest_commit = store.newest("lines")
        assert (
            latest_commit.notes["batch_id"] if latest_commit else -1
        ) == batch_id - 1
        with store.commit(batch_id=batch_id) as commit:
            commit.tables["lines"] = {}
        call_counts.append(len(calls))
    assert (
        call_counts[999] == call_counts[9]
        and max(map(len, file_contents.values())) < 200
    )
    calls.clear()
    assert Store(None, "output").newest("lines").number == 999 and len(calls) < 50


def test_reading_empty_store_raises_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="scored_lines"):
        Store(spark, tmp_path).latest("scored_lines")
