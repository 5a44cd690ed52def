"""Tests for chunked token counting against each tokenizer library's count of the full text."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, pre_tokenizers

from sqlinlay.llm import encoders, queries, token_counts
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

# Synthetic fragments that stress chunk boundaries: contractions, whitespace, special tokens,
# and multi-byte and combining characters.
FRAGMENTS = [
    *[
        "'",
        "'s",
        "'ll",
        "l",
        "s",
        "re",
        "a",
        "The",
        "İ",
        "ΑΣ",
        "e\u0301",
        "\u0323",
        "1",
        "2024",
    ],
    *[
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "▁",
        "\0",
        ".",
        "--",
        "<",
        "|>",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|endof", "<s>"],
    *["😀", "𠀀", "漢字", "。", "\u1100\u1161"],
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_text(rng, n_fragments):
    return "".join(
        x * rng.choice([1] * 9 + [12]) for x in rng.choices(FRAGMENTS, k=n_fragments)
    )


def test_query_matches_tokenizer_library(spark, samples):
    sample_dir = samples / "sf0.01"
    reference_count = make_reference_counter(get_tokenizer_path(TOKENIZER_FILES[0]))
    rows = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    sizes = [
        (x["doc_id"], len((x["text"] or "").encode()), reference_count(x["text"]))
        for x in rows
    ]
    assert_rows_equal(
        queries.document_tokens(spark, str(sample_dir)),
        [(*x, x[2] > 512) for x in sizes],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_count_is_exact_or_none_at_any_boundary(name):
    rng = random.Random(1)
    reference_count = make_reference_counter(get_tokenizer_path(name))
    encoder = encoders.create_encoder(
        encoders.load_vocabulary(get_tokenizer_path(name))
    )
    n_spliced = 0
    for text in (generate_edge_case_text(rng, 60) for _ in range(25)):
        total_tokens = reference_count(text)
        for boundary in range(1, len(text)):
            end = boundary + rng.randint(1, 120)
            chunk_tokens = token_counts.count_chunk_tokens(
                encoder, text[:end], boundary, end >= len(text)
            )
            assert chunk_tokens in (
                None,
                total_tokens - reference_count(text[boundary:]),
            ), (text, boundary, end)
            n_spliced += chunk_tokens is not None and end < len(text)
    assert encoder.can_splice() and n_spliced > 1000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_for_any_chunk_size(spark, name):
    rng = random.Random(2)
    path = get_tokenizer_path(name)
    texts = [generate_edge_case_text(rng, n) for n in range(0, 400, 10)]
    texts += [
        "a" * 3000,
        " " * 3000,
        f"{generate_text(rng, 50)} {'9' * 2000} {generate_text(rng, 900)}",
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    expected = list(enumerate(map(make_reference_counter(path), texts)))
    for chunk_chars in 101, token_counts.CHUNK_CHARS:
        counts_df = token_counts.count_tokens(
            docs_df, path, chunk_chars=chunk_chars, overlap_chars=40
        )
        assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_widens_overlap_only_for_failed_chunks(spark):
    text = "one two " * 250 + "x" * 2500 + " one two" * 1000
    vocabulary = spark.sparkContext.broadcast(
        encoders.load_vocabulary(get_tokenizer_path(TOKENIZER_FILES[0]))
    )
    texts_df = spark.createDataFrame([(1, text)], "key long, text string")
    chunks_df = token_counts.count_tokens_by_chunk(texts_df, vocabulary, 1000, 100)
    widened_df = chunks_df.filter("overlap > 100").select("start", "stop", "overlap")
    assert_rows_equal(widened_df, [(1000, 4000, 1600)])


def test_counts_edge_case_rows_and_preserves_columns(spark):
    path, docs_df = get_tokenizer_path(TOKENIZER_FILES[0]), create_documents_df(
        spark, make_edge_case_rows()
    )
    docs_df, reference_count = docs_df.selectExpr(
        "*", "1 AS _key", "2 AS _total", "3 AS key"
    ), make_reference_counter(path)
    expected = [(*row, reference_count(row.text)) for row in docs_df.collect()]
    assert_rows_equal(token_counts.count_tokens(docs_df, path), expected)
    assert token_counts.count_tokens(create_documents_df(spark, []), path).isEmpty()
    invalid_utf8_df = spark.sql("SELECT string(x'61ff') AS text, 'old' AS n_tokens")
    assert token_counts.count_tokens(invalid_utf8_df, path).drop("text").first() == (
        reference_count("a\ufffd"),
    )


def test_skips_splicing_for_tokenizer_with_unbounded_lookahead(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    path = str(tmp_path / "groups.json")
    digit_group_pattern = Regex(r"\d{1,3}(?=(?:\d{3})*\b)")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(digit_group_pattern, "isolated")
    text = "1000200" * 100
    expected = len(tokenizer.encode(text))
    tokenizer.enable_truncation(8)
    tokenizer.save(path)
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, [(1, text)]), path, chunk_chars=100
    )
    assert counts_df.first().n_tokens == expected
