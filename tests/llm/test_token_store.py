"""Test token IDs against the underlying tokenizer and validate the ORC files with a non-Spark reader."""

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fleetlens.llm import tokenization
from fleetlens.llm.token_store import read_token_store, write_token_store
from fleetlens.llm.tokenization import TokenizerSpec
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose


@pytest.fixture(scope="module")
def encoding(tokenizer_file) -> TokenizerSpec:
    return TokenizerSpec.load(tokenizer_file, end_id=2)


@given(st.lists(st.text() | st.text(" \t\n'sΣa\u0301\u00a0\x1c\x85.1^"), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoding, plain_ids, texts):
    encoded = encoding.encode(pa.array(texts, pa.string()))
    assert encoded.to_lists().to_pylist() == [[*plain_ids(text), 2] for text in texts]


def test_word_cache_overflow_does_not_change_token_ids(
    encoding, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenization, "_MEMO_WORDS", 70)
    encoder = tokenization._Encoder(encoding.definition)
    for text in (
        random_prose(1, 40),
        random_prose(1, 70),
        random_prose(1, 90),
        random_prose(2, 40),
        random_prose(2, 50),
    ):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_file):
    path = str(Path(tokenizer_file).with_name("byte_bpe_50k.json"))
    text = "Two  spaces\nand a line"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TokenizerSpec.load(path, 9).encode(pa.array([text])).values.tolist() == [
        *expected,
        9,
    ]


def test_store_contains_all_token_ids_in_document_order(
    spark, documents, encoding, plain_ids, settings, out
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [random_prose(seed, seed) for seed in range(200)] + EDGE_CASE_TEXTS
    write_token_store(documents(texts).repartition(5), out, encoding)
    token_ids = [[*plain_ids(text), 2] for text in texts]
    expected = list(
        zip(
            range(len(token_ids)),
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )
    assert sorted(read_token_store(spark, out).collect()) == expected
    assert sorted(read_token_store(spark, out, [150, 3, 999]).collect()) == [
        expected[3],
        expected[150],
    ]

    files = [orc.ORCFile(path) for path in sorted(Path(out, "tokens").glob("*.orc"))]
    assert len(files) > 1 and {file.file_version for file in files} == {"0.12"}
    assert [
        row for file in files for row in file.read()["ids"].to_pylist()
    ] == token_ids
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(texts), out, encoding)


def test_stripes_are_read_in_parallel_and_pruned_by_indexes(
    spark, encoding, settings, out
):
    documents_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 5) AS text"
    )
    write_token_store(
        documents_df, out, encoding, stripe_bytes=2**16, rows_per_index_entry=1000
    )
    files = [orc.ORCFile(path) for path in Path(out, "tokens").glob("*.orc")]
    assert sum(file.nstripes for file in files) > 2 * len(files)
    assert {file.row_index_stride for file in files} == {1000}

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert read_token_store(spark, out).selectExpr(
        "spark_partition_id()"
    ).distinct().count() > len(files)

    def count_scanned_rows(doc_id: int) -> int:
        result_df = read_token_store(spark, out, [doc_id])
        assert len(result_df.collect()) == 1 - doc_id % 2
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(20_100) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(20_101) == 0
