"""Idempotency tests: reruns must not duplicate output or reassign IDs. All rows are synthetic."""

from pyspark.sql.functions import col

from loadwright.frames import create_small_dataframe
from loadwright.jobs import alerts
from loadwright.jobs.film_catalog import load_credits
from loadwright.jobs.member_warehouse import load_flat_tables
from tests.support import assert_same_rows, collect_rows


def test_load_credits_preserves_surrogate_keys_and_continues_sequence(spark, space):
    dataset = space.dataset()
    oversized_title = "Z" * 46
    initial_roles = [("M", "Kim"), (oversized_title, "Kim")]
    for roles in (initial_roles, [*initial_roles, ("A", "Kim"), ("M", "Ali")]):
        load_credits(
            create_small_dataframe(
                spark, roles, "title string, lead_actor_actress string"
            ),
            dataset,
        )
    assert_same_rows(
        spark.table(f"{dataset}.movies").drop("price"), [(1, "M"), (3, "A")]
    )
    assert_same_rows(spark.table(f"{dataset}.cast_members"), [(1, "Kim"), (2, "Ali")])
    assert_same_rows(spark.table(f"{dataset}.movie_actors"), [(1, 1), (3, 1), (1, 2)])
    assert collect_rows(spark.table(f"{dataset}.movies_rejected").select("mid")) == [
        (2,)
    ]


def test_digest_is_resent_only_when_run_has_new_log_lines(spark, tmp_path):
    schema = "log_file string, line_no bigint, job_name string, log_line string"
    outbox = tmp_path
    lines = [("a", 1, "job", 'ERROR "é"'), ("b", 1, "job", "WARNING")]
    sent_counts = []
    for new_lines in ([], [], [("b", 2, "job", "ERROR")]):
        logs_df = create_small_dataframe(spark, lines + new_lines, schema)
        alerts.send_digests(logs_df, alerts.read_rule_file(spark, None), str(outbox))
        sent_counts.append(spark.read.text(str(outbox)).count())
    assert sent_counts == [2, 2, 3]


def test_flat_tables_are_overwritten_and_omit_excluded_fields(spark, table):
    rows = [
        (1, {"pin": 7}, [{"pin": 8, "tags": ["x", "y"]}]),
        (2, None, [{"pin": 9, "tags": []}]),
    ]
    schema = "id int, secret struct<pin: int>, cards array<struct<pin: int, tags: array<string>>>"
    documents_df = create_small_dataframe(spark, rows, schema)
    exclude = ["secret.pin", "cards.pin"]
    load_flat_tables(documents_df, "id", table)
    child_tables = load_flat_tables(
        documents_df, "id", table, where=col("id") == 1, exclude=exclude
    )
    assert collect_rows(table.read()) == [(1,)]
    assert collect_rows(child_tables["cards"].read()) == [(1, 0)]
    assert child_tables["cards_tags"].schema().names == [
        "id",
        "cards_pos",
        "list_pos",
        "element",
    ]
    assert_same_rows(
        child_tables["cards_tags"].read(), [(1, 0, 0, "x"), (1, 0, 1, "y")]
    )

    assert load_flat_tables(documents_df, "id", table, exclude=["cards"]) == {}
    assert not any(child.exists() for child in child_tables.values())
