"""Test lossless round trips for directly addressable codes (DAC) and the token store."""

import os
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import dac, queries
from wakeline.llm.token_store import (
    read_documents,
    read_manifest,
    read_tokens_at,
    write_token_store,
)
from wakeline.llm.tokenizing import Encoder

EDGE_CASE_ROWS = [
    (5, "Hello,  wörld!\n\tIt's 42°C <|endoftext|> ΟΔΟΣ é ́a   \x1c 😀"),
    (1, None),
    (2, ""),
    (None, "no id"),
    (-4, " \n "),
    (3, "twice"),
    (3, "twice"),
    (3, "and once more"),
    (9, generate_text("long", 20_000)),
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 160)),
]


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_layout(rows, tokenizer_name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


def make_codes_reader(data, read_sizes=None):
    def read(offset, size):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return dac.DacSequence(read)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=200,
    )
)
def test_dac_round_trips_with_bulk_and_elementwise_decoding(values):
    codes = make_codes_reader(dac.encode(np.array(values, np.uint32)))
    assert codes.decode().tolist() == list(codes) == values


def test_dac_compresses_skewed_values_and_bounds_bytes_read_per_lookup():
    values = np.minimum(
        np.random.default_rng(0).zipf(1.3, 100_000), 2**32 - 1
    ).astype(np.uint32)
    data, read_sizes = dac.encode(values), []
    codes = make_codes_reader(data, read_sizes)
    assert len(dac.optimize_chunk_widths(values)) > 2 and len(data) < len(values) * 1.2
    for index in range(0, len(values), 97):
        read_sizes.clear()
        assert codes[index] == values[index]
        assert sum(read_sizes) <= 73 * len(dac.optimize_chunk_widths(values))


@pytest.fixture(scope="module")
def encoders():
    return Encoder(get_tokenizer_path()), Encoder(get_tokenizer_path(), by_word=True)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t\v\f\r'sΣ́")),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert all(np.array_equal(a, b) for a, b in zip(expected, actual))


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_with_conflicting_columns(
    spark, tmp_path, name, by_word
):
    docs = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "start",
        "tie",
        "key_0",
        "n_tokens",
    )
    path = str(tmp_path / "a store")
    write_token_store(docs, path, Encoder(get_tokenizer_path(name), by_word=by_word), 2)
    assert list(
        map(tuple, read_documents(spark, path).orderBy("start").collect())
    ) == list(reference_token_layout(EDGE_CASE_ROWS, name))


def test_random_access_across_pages_and_files(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        session.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        output,
        Encoder(get_tokenizer_path()),
        2,
        page_tokens=200,
    )
    pages = read_manifest(session, output).collect()
    assert len(pages) > len({page.file for page in pages}) > 1

    # Simulate an orphan file left by a failed task.
    shutil.copy(
        Path(output) / pages[0].file, Path(output) / "tokens-000000-abandoned.dac"
    )
    token_ids = np.frombuffer(
        b"".join(row[3] for row in reference_token_layout(EDGE_CASE_ROWS)), "<u4"
    )
    positions = session.range(-37, len(token_ids) + 100, 37).toDF("position")
    assert dict(read_tokens_at(positions, output).collect()) == {
        pos: token_ids[pos] for pos in range(0, len(token_ids), 37)
    }
    assert read_documents(session, output).count() == len(EDGE_CASE_ROWS)


def test_duplicate_rows_are_distributed_across_write_tasks(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(0, 4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'again and again' AS text"
    )
    write_token_store(duplicates_df, output, Encoder(get_tokenizer_path()), 2)
    assert max(page.n_docs for page in read_manifest(session, output).collect()) <= 1000
    stored_rows = read_documents(session, output).collect()
    assert sorted(map(tuple, stored_rows)) == list(
        reference_token_layout([(7, "again and again")] * 4000)
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, output):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    encoder = Encoder(get_tokenizer_path())
    write_token_store(empty_df, output, encoder, 2)
    assert read_documents(spark, output).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(empty_df, output, encoder, 2)


def test_stored_corpus_matches_reference_layout(spark, stored_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_layout(
            read_parquet_rows(stored_dir, "documents", "doc_id", "text")
        )
    ]
    assert (
        sorted(map(tuple, queries.token_files(spark, stored_dir).collect())) == expected
    )


def test_uncached_words_are_batched_and_cache_overflow_preserves_token_ids(
    encoders, monkeypatch
):
    # Synthetic words. The extra ones appended below do not round-trip through the tokenizer unchanged.
    words = [f"{stem}{i}." for stem in ("Word", "wörd", "x" * 20) for i in range(300)]
    texts = pa.array([" ".join([*words, "e\u0301", "a\u00a0b", "\0" * 24]), None])
    expected = encoders[0].encode(texts)
    batch_sizes = []
    original_tokenize = Encoder._tokenize
    monkeypatch.setattr(
        Encoder,
        "_tokenize",
        lambda self, batch: batch_sizes.append(len(batch))
        or original_tokenize(self, batch),
    )
    monkeypatch.setattr("wakeline.llm.tokenizing._REMEMBERED_WORDS", 64)
    encoder = Encoder(get_tokenizer_path(), by_word=True)
    for _ in range(2):
        assert all(map(np.array_equal, encoder.encode(texts), expected))
    assert sum(batch_sizes) < len(words) / 4
