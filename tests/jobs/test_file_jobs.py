"""Tests for file ingestion jobs. All input files, including malformed ones, are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.jobs import audits, costs, discovery, dish_sales, films, people, tills
from loadwright.sources.objects import read_object_lines
from loadwright.warehouse.tables import Table, TableMissingError
from tests.support import (
    assert_same_rows,
    failing_on_call,
    make_objects_df,
    list_part_files,
    collect_rows,
    write_files,
)

COST_FILES = {
    "a.csv": b'id,name,cost\n007,"x,\ny",10\n7,z,20\n#8,z,1\n',
    "b.csv": b"cost,id\n30,7\n",
}


def test_costs_are_parsed_by_header_and_rejects_include_source_file(spark, tmp_path):
    root = write_files(tmp_path / "costs", COST_FILES)
    quarantine_dir = str(tmp_path / "rejected")
    output_dir = str(tmp_path / "means")
    means_df = costs.write_taxed_means(
        spark, root, "*.csv", output_dir, rate=2.0, quarantine=quarantine_dir
    )
    assert collect_rows(means_df) == [(7, 3, 40.0)]
    assert collect_rows(spark.read.text(output_dir)) == [("7: 40.0",)]
    assert collect_rows(
        spark.read.parquet(quarantine_dir).select("object_key", "id_text")
    ) == [("a.csv", "#8")]


def test_positional_cost_parsing_ignores_headers_and_quotes(spark, tmp_path):
    root = write_files(tmp_path, COST_FILES)
    assert collect_rows(
        costs.compute_positional_cost_means(spark, root, "*", rate=2.0)
    ) == [(7, 1, 20.0, 40.0)]
    with pytest.raises(Exception, match="bad row"):
        costs.compute_positional_cost_means(spark, root, "*", strict=True).collect()


def test_films_are_deduplicated_before_dropping_subject_column(
    spark, tmp_path, as_if_large
):
    header = "title,year_release,box_office,subject,lead_actor_actress\n"
    texts = {
        "a": header + "Été,1990,2675000,x,\nÉté,1990,2675000,y,\nOld,1989,9,x,A\n",
        "c": header + "Low,2000,25000,x,A\n",
        "b": header + "Été,1990,2675000.0,x,\nUnsold,2000,,x,A\nMid,2000,125000,x,A\n",
    }
    root = write_files(
        tmp_path / "in", {key: text.encode("latin-1") for key, text in texts.items()}
    )
    ranked_df = films.write_film_ranking(spark, root, "*", str(tmp_path / "ranking"))
    expected = [
        ("Été", 2.67, False),
        ("Été", 2.67, False),
        ("Mid", 0.12, True),
        ("Low", 0.03, True),
    ]
    actual = collect_rows(
        ranked_df.select("row_no", "title", "earnings", "lead_actor_actress_known")
    )
    assert actual == [(row_no, *film) for row_no, film in enumerate(expected)]
    shards = [
        path.read_text(encoding="utf-8").splitlines()
        for path in list_part_files(tmp_path)
    ]
    titles = [row["title"] for lines in shards for row in csv.DictReader(lines)]
    assert titles == [title for title, *_ in expected]


def test_people_are_appended_and_overflows_become_null(spark, tmp_path):
    lines = b'{"id": 9223372036854775807, "name": " a;\\"b\\" ", "age": 1}\n'
    lines += b'{"id": 2, "name": ""}\n{\n'
    output_dir = str(tmp_path / "people")
    quarantine_dir = str(tmp_path / "rejected")
    for _ in range(2):
        people.append_people(
            read_object_lines(make_objects_df(spark, {"a.jsonl": lines})),
            output_dir,
            quarantine_dir,
        )
    assert_same_rows(
        people.read_people(spark, output_dir),
        [(None, ' a;"b" ', 6), (4, None, None)] * 2,
    )
    assert (
        collect_rows(spark.read.parquet(quarantine_dir).select("line")) == [("{",)] * 2
    )


def test_ingest_is_idempotent_after_failed_ledger_write(spark, table):
    initial_files = {
        "pos/a.csv": b"x\n\nx\n",
        "pos/empty.csv": b"",
        "other/a.csv": b"x",
    }
    assert (
        tills.ingest_new_files(make_objects_df(spark, initial_files), table, "pos/")
        == 1
    )

    compressed = gzip.compress(b"y\n")
    backdated_files = {
        "pos/b.csv.gz": compressed,
        "pos/cut.csv.gz": compressed[:-4],
        "pos/blank.csv": b"\r\n",
    }
    objects_df = make_objects_df(spark, initial_files).union(
        make_objects_df(spark, backdated_files, datetime(2020, 1, 1))
    )
    with failing_on_call(Table, "overwrite", 2):
        tills.ingest_new_files(objects_df, table, "pos/")
    assert tills.ingest_new_files(objects_df, table, "pos/") == 2
    assert tills.ingest_new_files(objects_df, table, "pos/") is None
    assert_same_rows(
        tills.get_ingest_status(table),
        [
            ("pos/a.csv", 1, "loaded", 2),
            ("pos/b.csv.gz", 2, "loaded", 1),
            ("pos/cut.csv.gz", 2, "unreadable", 0),
            ("pos/blank.csv", 2, "loaded", 0),
        ],
    )


def test_ingest_uses_explicit_run_number_and_raises_on_missing_ledger(spark, table):
    objects_df = make_objects_df(spark, {"pos/a.csv": b"x\n"})
    assert tills.ingest_new_files(objects_df, table, "elsewhere/", run_no=1) is None
    assert tills.ingest_new_files(objects_df, table, "pos/", run_no=2) == 2
    tills.get_ledger_table(table).drop()
    with pytest.raises(TableMissingError, match="ledger"):
        tills.ingest_new_files(objects_df, table, "pos/")
    assert table.read().count() == 1


def test_scans_write_error_reports_and_typed_records(spark, tmp_path):
    output_dirs = [
        str(tmp_path / name) for name in ("tills", "calendar", "schemas", "typed")
    ]
    corrupt_df = make_objects_df(spark, {"cut.gz": b"{"})
    scans = [
        tills.read_till_exports,
        discovery.scan_calendar_replies,
        discovery.scan_field_lists,
    ]
    for scan, report_dir in zip(scans, output_dirs):
        assert scan(corrupt_df, report_dir).count() == 0
        assert collect_rows(spark.read.parquet(report_dir).select("object_key")) == [
            ("cut.gz",)
        ]
    discovery.save_with_inferred_types(
        make_objects_df(spark, {"a": b"n,x\n1,2.5\n"}), output_dirs[-1]
    )
    assert spark.read.parquet(output_dirs[-1]).dtypes == [
        ("n", "bigint"),
        ("x", "double"),
    ]


def test_audit_reports_every_malformed_file(spark):
    files = {
        "costs/a.csv": b"id,cost\n1,2\nx,2\ny,2\n",
        "films/a.csv": b"year_release,box_office\n1980,\n2000,$1\n",
        "scans/a.tsv": b"header\nstray\n",
        "scans/a.box": b"a 1 2 3 4 0\na 1\n",
        "scans/a.osd": b"Rotate: 0\nRotate: x\nMood: fine\n\n",
        "calendar/mixed.json": b'{"data": {"fiscalCalendar": [{}, 7]}}',
        "pos/1/short.csv": b"1,2,soup\n",
        "pos/1/fine.csv.gz": gzip.compress(b"1,2,soup,3,4.5"),
        "pos/1/cut.csv.gz": gzip.compress(b"1")[:-1],
        "calendar/reply.json": b"{}",
        "schemas/cut.json": b"[",
        "people/a.jsonl": b"{}\n{\n[]\n",
    }
    errors_by_file = {
        key: details
        for key, *details in collect_rows(
            audits.audit_landed_files(make_objects_df(spark, files))
        )
    }
    assert errors_by_file.pop("pos/1/cut.csv.gz")[0].startswith("EOFError")
    assert errors_by_file == {
        "calendar/reply.json": ["no weeks in the reply", 1],
        "schemas/cut.json": ["not a complete JSON list", 1],
        "people/a.jsonl": ["not a JSON object", 2],
        "costs/a.csv": ["invalid id", 2],
        "films/a.csv": ["invalid box_office", 1],
        "scans/a.tsv": ["expected 11 or 12 cells, found 1", 1],
        "scans/a.box": ["expected 6 cells, found 2", 1],
        "scans/a.osd": ["not a known label with a valid value", 2],
        "calendar/mixed.json": ["a list element is not a week", 1],
        "pos/1/short.csv": ["expected 5 fields, found 3", 1],
    }


def test_invalid_calendar_element_does_not_affect_valid_weeks(spark, tmp_path):
    response = (
        b'{"data": {"fiscalCalendar": [{"week": 1}, 7, null, "x", [], {"week": "2"}]}}'
    )
    weeks_df = discovery.scan_calendar_replies(
        make_objects_df(spark, {"a": response}), str(tmp_path)
    )
    assert collect_rows(weeks_df.select("list_pos", "fiscal_week")) == list(
        enumerate([1, *[None] * 4, 2])
    )


def test_load_dish_sales_reads_directory_and_writes_reports(spark, tmp_path, table):
    files = {
        "pos/20240105/a.csv": b"1,2,\x80 menu,3,4\nx\n",
        "pos/b.csv.gz": b"x",
        "a.csv": b"x",
    }
    root = write_files(tmp_path / "in", files)
    reports_dir = str(tmp_path / "reports")
    stores_df = create_small_dataframe(
        spark, [(1, "A")], "source_location_id bigint, brand_short_name string"
    )
    listing_df = dish_sales.load_dish_sales(
        root, "pos/", stores_df, table, reports_dir, encoding="cp1252"
    )
    assert collect_rows(table.read().drop("business_date")) == [
        ("A", "€ menu", 1, 3, 4.0)
    ]
    assert listing_df.columns == [
        "object_key",
        "size_bytes",
        "last_modified",
        "etag",
        "storage_class",
    ]
    csv_key, corrupt_key, _ = files
    for name, keys in {
        "listing": [csv_key, corrupt_key],
        "unused": [csv_key],
        "unreadable": [corrupt_key],
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{reports_dir}/{name}").select("object_key"), zip(keys)
        )
    dish_sales.load_dish_sales(root, "pos/*.gz", stores_df, table, reports_dir)
    assert table.read().isEmpty()
