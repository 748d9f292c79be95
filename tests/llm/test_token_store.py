"""Tests that the token store returns the reference tokenizer's ids in document order and that reads skip irrelevant data."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from perpupil.llm import queries
from perpupil.llm.byte_tokenizer import ByteLevelTokenizer
from perpupil.llm.corpus import get_tokenizer_path
from perpupil.llm.pieces import ID_TYPE
from perpupil.llm.token_store import (
    ROW_GROUP_SIZE,
    ROW_TOKENS,
    TokenStore,
    compute_document_checksums,
    write_tokens,
)
from tests.llm.support import make_documents, random_text
from tests.support import collect_dicts, collect_tuples

FRAGMENTS = [
    "a",
    "Zed",
    "é",
    "😀",
    "7",
    ".",
    ",",
    "'s",
    "'",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\x1c",
    "<|endoftext|>",
]
NUM_DOCUMENTS = 100_000


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer(
        get_tokenizer_path(queries.STORE_VOCABULARY), memory=50_000
    )


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.STORE_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def large_store(spark, tokenizer, tmp_path_factory) -> TokenStore:
    """A store of many short documents with even ids, written in small ORC stripes."""
    docs = spark.range(NUM_DOCUMENTS).selectExpr(
        "2 * id AS doc_id", "concat_ws(' ', id, hash(id), hash(-id)) AS text"
    )
    return write_tokens(
        docs,
        tokenizer,
        0,
        str(tmp_path_factory.mktemp("store") / "tokens [1]"),
        stripe_bytes=2**16,
    )


def collect_token_ids(df: DataFrame) -> list[int]:
    return [token for _, ids in collect_tuples(df, "start", "ids") for token in ids]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows output by the shard scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(
    tokenizer, library_ids, texts
):
    encoded = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(get_tokenizer_path(queries.WORD_VOCABULARY))


def test_edge_case_documents_round_trip_in_id_order(
    spark, tokenizer, library_ids, tmp_path
):
    full_row_text = "a" + " a" * (ROW_TOKENS - 2)
    rows = [
        (None, "no id"),
        (-3, random_text(1, 30_000)),
        (1, None),
        (2, ""),
        *[(4, "twice é😀")] * 2,
        (5, full_row_text),
    ]
    rows += [(6, full_row_text + " a"), (2**62, "last\n\n<|endoftext|>")]
    docs = make_documents(spark, rows[::-1]).selectExpr(
        "*", "0 AS ids", "0 AS shard", "0 AS copy"
    )
    store = write_tokens(
        docs, tokenizer, 9, str(tmp_path / "tokens"), shard_bytes=10_000
    )

    expected = [[*library_ids(text), 9] for _, text in rows]
    assert collect_token_ids(store.read()) == sum(expected, [])
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_tuples(
        compute_document_checksums(store.read()),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    ) == [
        (start, doc_id, len(ids), zlib.crc32(np.array(ids, ID_TYPE)))
        for start, (doc_id, _), ids in zip(offsets, rows, expected)
    ]
    assert max(len(row["ids"]) for row in collect_dicts(store.read())) == ROW_TOKENS
    assert (
        collect_token_ids(store.read_documents([-3, 3, 4]))
        == expected[1] + 2 * expected[4]
    )
    total = sum(map(len, expected))
    for start, end in [
        (0, 1),
        (2, 3 * ROW_TOKENS),
        (total - 5_000, total + 9),
        (7, 7),
        (total, total + 1),
    ]:
        assert (
            collect_token_ids(store.read_span(start, end))
            == sum(expected, [])[start:end]
        )


def test_shards_are_sorted_compact_and_readable_by_pyarrow(large_store):
    shards = [
        orc.ORCFile(path)
        for path in sorted(Path(large_store.folder).glob("shards/*.orc"))
    ]
    assert all(
        shard.nstripes > 1 and shard.row_index_stride == ROW_GROUP_SIZE
        for shard in shards
    )
    table = pa.concat_tables(shard.read() for shard in shards)
    assert table["doc_id"].to_pylist() == list(range(0, 2 * NUM_DOCUMENTS, 2))
    ((num_tokens, num_documents),) = collect_tuples(
        large_store.manifest().groupBy().sum("tokens", "documents")
    )
    assert (num_tokens, num_documents) == (
        len(table["ids"].combine_chunks().flatten()),
        NUM_DOCUMENTS,
    )
    assert sum(shard.content_length for shard in shards) < 2.5 * num_tokens


def test_shard_reads_are_split_across_tasks(spark, large_store):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**16)
    df = TokenStore(session, large_store.folder).read()
    rows_per_task = collect_tuples(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )
    assert (
        len(rows_per_task) > 2 * large_store.manifest().count()
        and sum(count for (count,) in rows_per_task) == NUM_DOCUMENTS
    )


def test_indexes_and_bloom_filters_prune_row_groups(spark, large_store):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    store = TokenStore(session, large_store.folder)
    assert 0 < count_scanned_rows(store.read_documents([70_000])) <= ROW_GROUP_SIZE
    assert (
        0 < count_scanned_rows(store.read_span(500_000, 500_010)) <= 2 * ROW_GROUP_SIZE
    )
    # These odd ids fall within the min/max ranges of ten row groups, so only the Bloom filters can prune them.
    assert (
        count_scanned_rows(store.read_documents(range(501, 2 * NUM_DOCUMENTS, 20_000)))
        <= 3 * ROW_GROUP_SIZE
    )


def test_duplicate_rows_do_not_skew_shards(spark, tokenizer, tmp_path):
    docs = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'the same' AS text"
    )
    store = write_tokens(
        docs, tokenizer, 0, str(tmp_path / "tokens"), shard_bytes=4_000
    )
    assert max(collect_tuples(store.manifest(), "documents")) < (1_000,)


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no finished token store"):
        TokenStore(spark, str(tmp_path)).read()
    store = write_tokens(make_documents(spark, []), tokenizer, 0, str(tmp_path))
    assert (
        compute_document_checksums(store.read()).collect()
        == store.read_span(0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_documents(spark, []), tokenizer, 0, str(tmp_path))


def test_sample_tokens_match_reference_tokenizer(
    spark, sample, sample_texts, library_ids
):
    ids_by_doc = {
        doc_id: [*library_ids(text), queries.STORE_SEPARATOR]
        for doc_id, text in sorted(sample_texts.items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert collect_tuples(queries.stored_tokens(spark, sample)) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, ID_TYPE)))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), offsets)
    ]
