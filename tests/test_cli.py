import pytest

from loadwright.cli import build_parser, main
from loadwright.frames import create_small_dataframe
from tests.support import assert_same_rows, write_files


def test_options_use_types_and_defaults_from_function_signature():
    args = build_parser().parse_args(
        ["reload-orders", "in", "2024-01-13", "t", "--load-no", "4"]
    )
    assert (args.day.isoformat(), args.load_no, args.quarantine) == (
        "2024-01-13",
        4,
        None,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["word-count", "in", "out", "--mode", "sometimes"])


def test_word_count_reads_glob_and_logs_run(spark, tmp_path):
    files = {
        "a.txt": "It's 5:30, it’s\n\nlate".encode(),
        "b.txt": b"late-ish",
        "c.md": b"skipped",
    }
    root = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    log_dir = tmp_path / "logs"
    main(["--log-folder", str(log_dir), "word-count", f"{root}/*.txt", str(output_dir)])
    expected = ["It's: 1", "5: 1", "30: 1", "it: 1", "s: 1", "late: 2", "ish: 1"]
    assert_same_rows(spark.read.text(str(output_dir)), zip(expected))
    assert "End of the job <word_count>" in next(log_dir.iterdir()).read_text()


def test_files_are_loaded_and_exported(spark, table, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": b"n\n1\nx\n", "n.json": b'[{"name": "n", "type": "INTEGER"}]'},
    )
    paths = [str(tmp_path / name) for name in ("n.json", "a.csv", "export")]
    main(["load-files", paths[0], table.name, paths[1], "--max-bad-rows", "1"])
    main(["export-table", table.name, paths[2]])
    assert_same_rows(spark.read.csv(paths[2], header=True), [("1",)])


def test_published_orders_can_be_consumed(spark, space, table, capsys):
    schema = "order_id bigint, brand string, store_id bigint, order_note string"
    create_small_dataframe(spark, [(1, "A", 7, None)], schema).write.parquet(
        space.path("orders")
    )
    broker = space.path("broker")
    main(
        [
            "publish-orders",
            space.path("orders"),
            broker,
            "orders",
            space.path("producer"),
        ]
    )
    main(
        [
            "consume-topics",
            broker,
            table.name,
            space.path("consumer"),
            "--pattern",
            "ord.*",
        ]
    )
    assert 'key=7 value={"order_id":1,"brand":"A"}' in capsys.readouterr().out


def test_runs_predefined_query_by_name(spark, data_dir, capsys):
    main(["query", "store_dimension_scan", data_dir])
    assert "locationId" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from"):
        main(["query", "no_such_query", data_dir])
