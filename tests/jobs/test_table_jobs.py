import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from loadwright.frames import create_small_dataframe
from loadwright.jobs import alerts, movie_model, sales
from loadwright.jobs.extracts import conform_and_load
from loadwright.operators.logs import summarize_runs
from loadwright.sources.lines import read_job_logs
from loadwright.warehouse.layout import TimePartitioning, Layout
from tests.support import assert_same_rows, get_input_files, collect_rows


def test_conform_and_load_writes_table_and_parseable_run_log(spark, table, tmp_path):
    extract_df = create_small_dataframe(
        spark,
        [(datetime(2024, 1, 5, 1, 2, 3, 4), ' "a",\r\n\\b ', 1e300, 7)],
        "at timestamp_ntz, note string, amount double, unlisted int",
    )
    schema = StructType.fromDDL(
        "note string, at timestamp_ntz, amount double, code string"
    )
    layout = Layout(TimePartitioning("at", "month"))
    log_dir = str(tmp_path / "logs")
    report = conform_and_load(
        extract_df,
        schema,
        table,
        str(tmp_path / "staged"),
        layout=layout,
        log_folder=log_dir,
    )
    assert collect_rows(table.read()) == [
        (datetime(2024, 1, 5, 1, 2, 3), '"a",\r\n\\b', 1e300, 7, None)
    ]
    assert table.partitions() == {"2024-01-01"}
    assert report.loaded == 1 and "the extract lacks code" in report.problems[0]
    runs_df = summarize_runs(read_job_logs(spark, log_dir)).select(
        "job_name", "warnings", "finished"
    )
    assert collect_rows(runs_df) == [("conform_and_load", 1, True)]


def test_only_unsuppressed_digests_are_written_to_outbox(spark, tmp_path):
    # Synthetic log lines.
    logs_df = create_small_dataframe(
        spark,
        [
            ("a", 2, "50%", "WARNING two"),
            ("a", 1, "50%", "ERROR one"),
            ("b", 1, "sync", "ERROR one"),
        ],
        "log_file string, line_no bigint, job_name string, log_line string",
    )
    (tmp_path / "rules.txt").write_text("two,one\n")
    rules_df = alerts.read_rule_file(spark, str(tmp_path / "rules.txt"))
    outbox = str(tmp_path / "outbox")
    digests_df = alerts.send_digests(logs_df, rules_df, outbox).select(
        "suppressed", "digest"
    )
    sent_digest = "*`[sync]`*\n>ERROR one\n>"
    assert_same_rows(
        digests_df,
        [(True, "*`[50%]`*\n>ERROR one\n>WARNING two\n>"), (False, sent_digest)],
    )
    assert collect_rows(spark.read.json(outbox).select("digest")) == [(sent_digest,)]
    assert alerts.read_rule_file(spark, str(tmp_path / "missing.txt")).count() == 0


def test_load_model_loads_parent_tables_first_and_is_idempotent(spark, space):
    schemas = {
        rules.name: rules.columns.replace("(2,0)", "(4,0)")
        for rules in movie_model.MODEL
    }
    rows = {
        "members": [(1, "A"), (2, "B")],
        "movies": [(1, "Kept", Decimal(10)), (2, "Dear", Decimal(100))],
        "cast_members": [(1, "C")],
        "reviews": [(1, None, 4, 1, 1), (2, None, 2, 1, 1), (3, None, 5, 2, 1)],
        "movie_guests": [(1, 1, None, 1), (1, 2, None, 3)],
        "movie_actors": [(1, 1), (1, 9)],
    }
    input_dfs = {
        name: create_small_dataframe(spark, rows[name], schemas[name]).coalesce(1)
        for name in rows
    }
    for _ in range(2):
        summary_df = movie_model.load_model(spark, input_dfs, space.dataset())
    assert_same_rows(
        summary_df.filter("verdict <> 'loaded'"),
        [
            ("movies", "bad_value", 1),
            ("reviews", "orphan", 1),
            ("movie_actors", "orphan", 1),
        ],
    )
    assert collect_rows(spark.table(space.table("movie_ratings"))) == [
        (1, "Kept", 3.0, 40, 80)
    ]
    assert collect_rows(spark.table(space.table("movies_rejected"))) == [
        (2, "Dear", 100, "bad_value")
    ]
    assert spark.table(space.table("movie_directors")).count() == 0


def test_refresh_drops_emptied_partitions_and_preserves_those_outside_window(
    spark, table
):
    def march(day):
        return datetime(2024, 3, day)

    order_versions = [
        (1, march(1), march(1), 1.0),
        (1, march(6), march(1), 2.0),
        (2, march(4), march(4), 1.0),
        (2, march(6), march(5), math.nan),
        (3, march(7), march(5), 9.0),
    ]
    schema = "order_id int, updated_ts timestamp_ntz, order_ts timestamp_ntz, subtotal double"
    extracts_df = create_small_dataframe(spark, order_versions, schema)
    sales.refresh_daily_sales(extracts_df, table, march(5), run_no=1)
    stale_files = get_input_files(table.read_partitions(["2024-03-01"]))
    for _ in range(2):
        sales.refresh_daily_sales(extracts_df, table, march(7), run_no=2, rollback=2)
    assert_same_rows(
        table.read(), [(date(2024, 3, 1), 1, 1, 1.0), (date(2024, 3, 5), 2, 1, None)]
    )
    assert stale_files < get_input_files(table.read())


def test_validate_model_counts_violations_and_saves_invalid_rows(spark, tmp_path):
    movies_df = create_small_dataframe(
        spark, [(1, "Dear", 100)], "mid bigint, title string, price int"
    )
    counts_df = movie_model.validate_model(
        spark, {"movies": movies_df}, str(tmp_path / "violations")
    )
    expected = {"unique": 0, "not_null": 0, "max_length": 0, "range": 1}
    assert dict(collect_rows(counts_df.select("rule", "violations"))) == expected
    saved_rows = collect_rows(spark.read.parquet(str(tmp_path / "violations")))
    assert saved_rows == [
        ("movies", "price", "range", '{"mid":1,"title":"Dear","price":100}')
    ]
