import itertools
import random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loadwright.frames import create_small_dataframe
from loadwright.llm.chunks import resolve_tokenizer_path
from loadwright.llm.queries import TOKENIZER_FILE
from loadwright.llm.token_files import TokenFile, read_documents, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_rows


def expected_rows(texts, end_id, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    return list(
        zip(
            itertools.count(),
            itertools.accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


def write(docs_df, output_dir, tokenizer_file=TOKENIZER_FILE, **options):
    return write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(tokenizer_file), **options
    )


@pytest.mark.parametrize(
    "name, end_id", [(TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_documents_round_trip_in_id_order(spark, tmp_path, name, end_id):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, n % 9) for n in range(300)),
    ]
    write(
        documents(spark, texts).repartition(5),
        tmp_path,
        name,
        end_id=end_id,
        sequence_length=4,
    )
    assert_same_rows(
        read_documents(spark, str(tmp_path)), expected_rows(texts, end_id, name)
    )


def test_sequences_have_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    text = generate_prose(random.Random(1), 3000)
    (entry,) = write(
        documents(spark, [text]), tmp_path, end_id=2, sequence_length=7
    ).collect()
    ((_, _, token_ids),) = expected_rows([text], 2)
    table = pa.ipc.open_stream(pa.memory_map(str(tmp_path / entry.file))).read_all()
    assert table.schema.types[:2] == [pa.list_(pa.uint16(), 7), pa.list_(pa.bool_(), 7)]
    assert (len(table), len(token_ids)) == (entry.n_sequences, entry.n_tokens)

    with TokenFile(str(tmp_path / entry.file), entry.batch_offsets) as token_file:
        allocated_before = pa.total_allocated_bytes()
        sequences = {
            n: token_file[n] for n in (entry.n_sequences - 1, 0, 256, 255, 700)
        }
        assert pa.total_allocated_bytes() <= allocated_before
        for index, (values, mask) in sequences.items():
            assert (
                values[mask.to_pylist()].tolist()
                == token_ids[7 * index : 7 * index + 7]
            )


def test_writes_null_and_duplicate_ids_and_ignores_orphaned_files(spark, tmp_path):
    rows = [(5, "a", "x"), (None, "b", "x"), (5, "a", "x"), (-1, None, "x")]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, start string"
    )
    (tmp_path / "shard-000000-unfinished.arrows").write_bytes(
        b"left by a lost executor"
    )
    write(docs_df, tmp_path, end_id=2)
    actual = collect_rows(read_documents(spark, str(tmp_path)).orderBy("start"))
    assert actual == [
        (None, 0, [65, 2]),
        (-1, 2, [2]),
        (5, 3, [64, 2]),
        (5, 5, [64, 2]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write(docs_df, tmp_path, end_id=2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write(documents(spark, []), tmp_path, end_id=2).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty()
