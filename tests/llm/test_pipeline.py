from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from loadwright.frames import create_small_dataframe
from loadwright.plans import read_table
from loadwright.workspace import stored
from tests.llm.support import read_column_by_id, brute_force_duplicate_groups
from tests.support import collect_rows


def test_pipeline_stages_end_to_end(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    labels = read_column_by_id(data_dir, "labels", "quality")
    good_ids = {i for i, label in labels.items() if label == 1 and texts[i]}
    bad_ids = {i for i, label in labels.items() if label == 0}
    clean_text = next(texts[i] for i in sorted(good_ids) if 1000 < len(texts[i]) < 3000)
    # Synthetic input: clean prose in an alphabet that no labelled document uses.
    unknown_lang_text = clean_text.translate(
        {ord("a") + n: ord("а") + n for n in range(26)}
    )
    langs = read_column_by_id(data_dir, "documents", "lang")
    long_text = "\n".join(texts[i] for i in sorted(good_ids) if langs[i] == "en")
    extra_rows = [
        (-1, unknown_lang_text),
        (-2, clean_text),
        (-2, clean_text),
        (-3, None),
        (-4, ""),
        (-5, long_text),
    ]
    texts |= extra_rows
    docs_df = read_table(spark, data_dir, "documents").unionByName(
        create_small_dataframe(spark, extra_rows, "doc_id bigint, text string"),
        allowMissingColumns=True,
    )
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("kept", "score", "size", "token_ids")}
    )

    input_dtypes, stage_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
        stage_ids[name] = Counter(i for (i,) in collect_rows(docs_df.select("doc_id")))

    assert len(good_ids - set(stage_ids["quality"])) <= 0.01 * len(good_ids)
    assert len(bad_ids & set(stage_ids["quality"])) <= 0.05 * len(bad_ids) and not {
        -3,
        -4,
    } & set(stage_ids["quality"])
    assert (
        -1 in stage_ids["quality"] - stage_ids["language"]
        and len(stage_ids["quality"] - stage_ids["language"]) < 5
    )
    groups = brute_force_duplicate_groups(
        {i: texts[i] for i in stage_ids["language"]}, "0.8"
    )
    assert stage_ids["near_duplicates"] == Counter(
        i for i, _, _, is_kept in groups if is_kept
    )
    assert set(stage_ids["mix"]) < set(stage_ids["near_duplicates"]) and set(
        stage_ids["mix"].values()
    ) == {1, 2}
    assert (
        -5 in stage_ids["near_duplicates"] and stage_ids["tokenize"] == stage_ids["mix"]
    )
    assert docs_df.filter("not round_trips or n_tokens = 0").isEmpty()


def test_language_filter_is_noop_without_language_labels(spark, data_dir):
    docs_df = create_small_dataframe(
        spark, [(1, "some text", None)], "doc_id bigint, text string, lang string"
    )
    assert collect_rows(
        corpus_pipeline.filter_language(spark, docs_df, data_dir)
    ) == collect_rows(docs_df)


def test_empty_input_tables_produce_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
