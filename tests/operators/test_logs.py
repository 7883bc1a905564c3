"""Tests for log parsing and suppression. All log lines are synthetic."""

import random
import re
from datetime import datetime

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.operators import logs
from loadwright.operators.suppression import mark_suppressed, parse_rules
from loadwright.session import temporary_settings
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NOON = datetime(2024, 1, 5, 12)


def record(message, level="INFO", source="job.main", second=0):
    return f"2024-01-05 12:00:{second:02} [{level}] : <{source}> : {message}"


def make_log_df(spark, **files):
    rows = [
        (name, 3 * position, "job", line)
        for name, lines in files.items()
        for position, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(
        spark, rows, "log_file string, line_no bigint, job_name string, log_line string"
    )


def test_flagged_lines_parses_only_well_formed_records(spark):
    lines = [
        record("a> : b [x] ", "ERROR", "load.<module>"),
        record("LAST_ERROR_CODE", source="plain"),
        record("impossible time", "WARNING", second=61),
        "  raise CRITICAL",
        record("error in lower case"),
    ]
    flagged_df = logs.flagged_lines(make_log_df(spark, a=lines))
    assert collect_rows(
        flagged_df.select("logged_at", "level", "module", "function_name", "message")
    ) == [
        (NOON, "ERROR", "load", "<module>", "a> : b [x] "),
        (NOON, "INFO", "plain", None, "LAST_ERROR_CODE"),
        (None,) * 5,
        (None,) * 5,
    ]


@pytest.mark.parametrize("lines_per_band", [1, 7, 1000])
def test_record_assembly_is_independent_of_chunk_boundaries(spark, lines_per_band):
    traceback = [f"frame {n}" if n % 3 else "" for n in range(9)]
    log_df = make_log_df(
        spark,
        a=[
            "before the first record",
            record("one"),
            *traceback,
            record(""),
            record("three"),
            "end",
        ],
        b=["only noise", "more noise"],
    )
    records_df = logs.assemble_records(log_df, lines_per_band).select(
        "line_no", "lines", "message"
    )
    expected = [
        (6, 10, "\n".join(["one", *traceback])),
        (36, 1, ""),
        (39, 2, "three\nend"),
    ]
    assert_same_rows(records_df, expected)


def test_flagged_text_preserves_line_order_across_chunks(spark):
    lines = [f"ERROR {n}" if n % 2 else "fine" for n in range(40, 0, -1)]
    text_df = logs.collect_flagged_text(
        make_log_df(spark, a=lines, b=["fine"]).repartition(4), lines_per_band=10
    )
    expected = "".join(f"{line}\n" for line in lines if line != "fine")
    assert collect_rows(text_df) == [("a", "job", 20, expected)]


def test_run_summary_counts_log_levels_not_message_keywords(spark):
    log_df = make_log_df(
        spark,
        done=[
            record("no ERROR"),
            record("x", "CRITICAL"),
            record("End of the job", second=9),
        ],
        cut=["End of the job"],
    )
    expected = [
        ("done", "job", 3, NOON, 9, 0, 1, True),
        ("cut", "job", 1, None, None, 0, 0, False),
    ]
    assert_same_rows(logs.summarize_runs(log_df), expected)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"], ids=["joined", "inline"])
@pytest.mark.parametrize(
    "rules",
    [
        [],
        ["", "  ", "lock wait ran,ERROR", "9,% (soft)", " b", "🍜,", "[x]", "[x]"],
        [","],
    ],
    ids=["none", "several", "empty terms"],
)
def test_suppression_rule_matches_when_all_terms_occur(spark, rules, broadcast_limit):
    texts = [
        "ERROR: lock wait ran out",
        "lock wait ran",
        "9% (soft)",
        "a b",
        "ab",
        "é🍜",
        "x",
        "",
    ]
    df = create_small_dataframe(spark, enumerate([*texts, None]), "id int, text string")
    rules_df = parse_rules(create_small_dataframe(spark, zip(rules), "line string"))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        marked_df = mark_suppressed(df, "text", rules_df, ["id"])
    terms = [rule.split(",") for rule in rules if rule.strip()]
    expected = [
        (text, any(all(t in text for t in rule) for rule in terms)) for text in texts
    ]
    assert_same_rows(marked_df.select("text", "suppressed"), [*expected, (None, False)])
    assert "NestedLoop" not in get_physical_plan(marked_df)


def test_thousands_of_overlapping_rules_are_evaluated_without_shuffle_or_join(spark):
    rng = random.Random(0)

    def generate_text(min_length, max_length):
        return "".join(rng.choices("ab.(é\\|", k=rng.randint(min_length, max_length)))

    rules = [[generate_text(3, 7), generate_text(3, 4)] for _ in range(3000)]
    texts = [generate_text(0, 80) for _ in range(400)]
    df = create_small_dataframe(spark, enumerate(texts), "id int, text string")
    rules_df = create_small_dataframe(spark, zip(rules), "terms array<string>")
    marked_df = mark_suppressed(df, "text", rules_df, ["id"]).drop("id")
    expected = [
        (text, any(all(t in text for t in rule) for rule in rules)) for text in texts
    ]
    assert 50 < sum(suppressed for _, suppressed in expected) < 350
    assert_same_rows(marked_df, expected)
    assert not re.search("Exchange|Join|Generate", get_physical_plan(marked_df))
