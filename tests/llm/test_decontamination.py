"""Test benchmark leak detection against brute-force edit distance per document and passage."""

import random

import numpy as np
import pytest

from sqlinlay.llm import decontamination, queries
from sqlinlay.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_leaks,
    find_skipped_items,
)
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def min_edit_distance(passage, text):
    chars = np.array([*map(ord, text)], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (chars != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def split_passages(item):
    n_halves = 2 * max(1, len(item) // 80)
    boundaries = [n * len(item) // n_halves for n in range(n_halves + 1)]
    windows = [item[start : start + 80] for start in range(0, len(item) - 80, 8)] + [
        item[-80:]
    ]
    return windows + [item[start:end] for start, end in zip(boundaries, boundaries[2:])]


def apply_random_edits(rng, text, n_edits):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["ß"], [chars[pos], "😀"]])
    return "".join(chars)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


@pytest.mark.parametrize(
    ("block_chars", "positions_at_once"), [(10**6, 1 << 18), (400, 256)]
)
def test_qgram_filter_keeps_all_matches_within_edit_budget(
    spark, monkeypatch, block_chars, positions_at_once
):
    monkeypatch.setattr(decontamination, "_POSITIONS_AT_ONCE", positions_at_once)
    rng = random.Random(1)
    items = [generate_text(rng, n_words) for n_words in (7, 12, 20, 35, 60)] + [
        "ab" * 45
    ]
    rows = []
    for doc_id in range(90):
        item = rng.choice(items)
        leak = apply_random_edits(rng, item, rng.randint(0, len(item) // 6))
        rows.append(
            (
                doc_id,
                generate_text(rng, doc_id % 3 * 20)
                + leak
                + generate_text(rng, doc_id % 2 * 20),
            )
        )
    expected = []
    for doc_id, text in rows:
        for item_id, item in enumerate(items):
            costs = [
                (min_edit_distance(passage, text), len(passage))
                for passage in split_passages(item)
            ]
            error_rates = [
                edits / size
                for edits, size in costs
                if edits <= min(size // 10, size // 8 - 1)
            ]
            expected += [(doc_id, item_id, min(error_rates))] if error_rates else []
    assert 40 < len(expected) < len(rows)
    benchmark_df = create_benchmark_df(spark, list(enumerate(items)))
    # With masking off, the last item is the filter's worst case for repeated q-grams.
    rule = MatchRule(mask_runs=False)
    leaks_df = find_leaks(
        create_documents_df(spark, rows), benchmark_df, rule, block_chars=block_chars
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "error_rate"), expected)


def test_finds_every_72_character_excerpt(spark):
    rng = random.Random(2)
    items = [
        generate_text(rng, 200)[: size - 1] + "." for size in (81, 143, 159, 233, 394)
    ]
    excerpts = [
        (item_id, item[start : start + 72])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 71)
    ]
    rows = [
        (n, "#" * (n % 20) + text + "#" * (n % 11))
        for n, (_, text) in enumerate(excerpts)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, list(enumerate(items))),
    )
    expected = [(n, item_id) for n, (item_id, _) in enumerate(excerpts)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected)


def test_finds_item_with_all_edits_in_the_middle(spark):
    # The item and its corrupted copy are synthetic test data.
    item = generate_text(random.Random(3), 50)[:119] + "."
    docs_df = create_documents_df(spark, [(1, item[:54] + "#" * 12 + item[66:])])
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, [(7, item)]))
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "error_rate"), [(1, 7, 0.1)])


def test_matches_short_items_exactly_and_reports_skipped_items(spark):
    items = [
        "Who wrote Middlemarch?",
        "日本の首都は？",
        "yes",
        None,
        "who wrote middlemarch?",
    ]
    texts = [
        "Q: WHO wrote Middlemarch? A: yes",
        "Who wrote Middlemarsh?",
        "問題：日本の首都は？",
    ]
    benchmark_df = create_benchmark_df(spark, list(enumerate(items)))
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    expected = [(0, 0, 3, 25), (0, 4, 3, 25), (2, 1, 3, 10)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "start", "end"), expected)
    assert_rows_equal(find_skipped_items(benchmark_df), [(2, "yes"), (3, "")])


def test_repeated_character_run_alone_yields_no_leaks_or_candidates(spark):
    prefix = "Fill in the table of the five longest rivers."
    suffix = "Name each country it crosses."
    item = f"{prefix} {'-' * 200} {suffix}"
    texts = [
        item,
        f"{prefix.replace('five', 'four')} {'-' * 80}",
        f"x {'-' * 72}",
        "-" * 20_000,
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, [(1, item)]),
    )
    assert_rows_equal(leaks_df.select("doc_id"), [(0,), (1,)])
    index = decontamination._build_index(
        create_benchmark_df(spark, [(1, item)]).toArrow(), MatchRule()
    )
    assert not list(
        decontamination._find_candidate_bands(
            index, np.full(20_000, ord("-")), 0, 20_000
        )
    )


def test_multi_block_benchmark_reads_documents_once(spark):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, generate_text(rng, 30)) for n in range(20)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, items)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, items), block_chars=250)
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), [(n, n) for n in range(20)])
    assert rows_read.value == 20


def test_handles_spans_excerpts_and_edge_case_rows(spark):
    item = (
        "Which river flows through the old town, and in what year was its first stone bridge "
        "built? Answer with the name of the river, a comma, and then the year as four digits, "
        "nothing more."
    )
    contaminated_rows = [
        (1, f"😀é {item} end"),
        (1, f"😀é {item} end"),
        (2, item.upper().replace(" ", "\n")),
        (3, item[40:150]),
        (None, item),
        (4, "x" * 3_000_000 + item),
    ]
    clean_rows = [
        (5, item[:45]),
        (6, item[45:90]),
        (1, "another text"),
        (7, "yes"),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, "yes")]
    )
    leaks = collect_by_doc_id(find_leaks(docs_df, benchmark_df))
    assert leaks.keys() == {1, 2, 3, 4, None}
    assert (leaks[1].start, leaks[1].end, leaks[1].error_rate) == (3, 3 + len(item), 0)
    assert leaks[4].start == 3_000_000
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        create_documents_df(spark, clean_rows).collect(),
    )
    assert find_leaks(docs_df, create_benchmark_df(spark, [])).isEmpty()
    assert find_leaks(create_documents_df(spark, []), benchmark_df).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, samples):
    sample_dir = samples / "sf0.01"
    items = [
        row.text
        for row in spark.read.parquet(str(sample_dir / "benchmark.parquet")).collect()
    ]
    docs = spark.read.parquet(str(sample_dir / "documents.parquet")).collect()
    expected = [(doc.doc_id, any(item in doc.text for item in items)) for doc in docs]
    assert any(flag for _, flag in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, str(sample_dir)).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
