"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from sqlinlay.llm import near_dedup, queries
from sqlinlay.llm.minhash import SimilarityConfig
from sqlinlay.llm.near_dedup import (
    MAX_REGION_WEIGHT,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def reference_near_dedup(rows, n_words):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(1, len(words) - n_words + 1))
        shingles[doc_id] = {tuple(words[n : n + n_words]) for n in starts if words}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if (
            group_ids[id_a] != group_ids[id_b]
            and set_a
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    ]


def make_near_duplicate(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("n_words", "region_weight"), [(2, 6_000), (5, MAX_REGION_WEIGHT)]
)
def test_matches_reference_on_large_clusters_chains_and_shared_passages(
    spark, n_words, region_weight
):
    rng = random.Random(n_words)
    base_text = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(30):
        chain.append(make_near_duplicate(rng, chain[-1], 2))
    texts = [
        *(
            make_near_duplicate(rng, base_text, rng.randint(1, 16 // n_words))
            for _ in range(200)
        ),
        *[base_text] * 50,
        *(f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)),
        *chain,
        *(generate_text(rng, rng.randint(0, 6)) for _ in range(60)),
        *("One two", "one\tTWO ", "É", "é"),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        SimilarityConfig(n_words),
        region_weight=region_weight,
    )
    assert_rows_equal(groups_df.drop("doc_key"), reference_near_dedup(rows, n_words))


def test_groups_templated_pages_exactly_without_all_pairs_block_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    original_links = near_dedup._links
    template = generate_text(rng, 100)
    pages = [f"{template} {generate_text(rng, 16)}" for _ in range(900)]
    pages += [make_near_duplicate(rng, page, 5) for page in pages[:100]]
    # The extra pages are almost entirely template text, so its shingles alone make them match.
    rows = list(
        enumerate(
            pages + [f"{template} {generate_text(rng, n)}" for n in range(10, 15)]
        )
    )

    def links_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_links(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(2), region_weight=6_000
    )
    assert_rows_equal(groups_df.drop("doc_key"), reference_near_dedup(rows, 2))
    # Comparing all pairs of these 62 blocks would need over 100 rows per page per oversized bucket.
    assert row_counts[-1] < 10 * len(rows)


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    edge_case_rows = make_edge_case_rows()
    words = [str(n) for n in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    expected = [
        (1, " ".join(words)),
        (3, below_threshold),
        (9001, ""),
        *dict.fromkeys(edge_case_rows),
    ]
    duplicates = [
        (2, at_threshold),
        (None, " ".join(words)),
        (9999, edge_case_rows[3][1] + " more"),
        edge_case_rows[4],
    ]
    deduped_df = drop_near_duplicates(create_documents_df(spark, duplicates + expected))
    assert_rows_equal(deduped_df, create_documents_df(spark, expected).collect())
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, samples):
    sample_dir = samples / "sf0.001"
    rows = (
        spark.read.parquet(str(sample_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.near_duplicates(spark, str(sample_dir)), reference_near_dedup(rows, 2)
    )
