"""Test the license scan against a brute-force phrase search and hand-edited notices."""

import random
import re

import pyarrow as pa
import pytest

from sqlinlay.llm import licenses, queries
from sqlinlay.llm.license_templates import (
    FAMILY_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from sqlinlay.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, family.label)
        for family in FAMILY_NAMES
        for phrase in [family.text.lower().split()]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *bounds, ",".join(labels)


def test_finds_every_occurrence_of_license_family_names(spark, tmp_path):
    rng = random.Random(1)
    fragments = "GNU general_public License license MIT apache CC-BY cc by licensé İ x1 \0".split(
        " "
    )
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(300)
    ]
    rows += [
        (300, "the mit"),
        (301, "license"),
        (302, "cc by " * 50_000),
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.license_labels(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in actual], [reference_license_scan(*row[:2]) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.n_base else 0)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    texts = {
        -1: "/*\n * "
        + notice.replace("software and", "program and all").replace(", ", ",\n * "),
        -2: notice.replace("without restriction", "with some restriction"),
        -3: notice[:60] + " and so on" * 20 + notice[60:],
    }
    rows = [
        *texts.items(),
        *((n, f"Intro. {x.text}. Outro") for n, x in enumerate(NOTICES)),
    ]
    scanned = collect_by_doc_id(scan_licenses(create_documents_df(spark, rows)))
    [fuzzy_match] = scanned[-1].licenses
    assert (fuzzy_match.label, fuzzy_match.word) == (
        "mit",
        0,
    ) and 0.9 < fuzzy_match.score < 1
    assert scanned[-2].licenses == scanned[-3].licenses == []
    for doc_id, template in enumerate(NOTICES):
        assert (template.label, 1) in {
            (x.label, x.score) for x in scanned[doc_id].licenses
        }
    assert {match.label for match in scanned[0].licenses} == {"gpl", "gpl-2.0"}


def test_labels_spdx_tags_versions_and_combined_terms(spark):
    expected_labels = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
        "the GNU Affero General Public License v3": "agpl agpl-3.0",
        "under LGPLv2.1": "lgpl-2.1",
        "CC BY-NC-ND 4.0": "cc-by cc-by-nc cc-by-nc-nd",
    }
    for row in scan_licenses(
        create_documents_df(spark, list(enumerate(expected_labels)))
    ).collect():
        assert (
            sorted(match.label for match in row.licenses)
            == expected_labels[row.text].split()
        )


def test_finds_exact_match_templates_at_any_position(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    rng = random.Random(2)
    exact_templates = [x for x in TEMPLATES if not x.key_phrases]
    phrases = [tokenize(template.text) for template in exact_templates]
    fragments = [" ".join(words[start:]) for words in phrases for start in (0, 1, -1)]
    rows = [(n, " ".join(rng.choices(fragments, k=12))) for n in range(200)]
    for row in scan_licenses(
        create_documents_df(spark, rows), exact_templates
    ).collect():
        words = tokenize(row.text)
        assert [(match.word, match.template) for match in row.licenses] == [
            (start, template_idx)
            for start in range(len(words))
            for template_idx, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]


def test_skips_templates_whose_rarest_word_is_absent(spark, monkeypatch):
    texts = ["the license of the town", "the town"]
    templates = [
        LicenseTemplate(f"own-{n}", f"the license number{n}") for n in range(1000)
    ]
    index = licenses._build_index(
        create_documents_df(spark, list(enumerate(texts))), templates
    )
    monkeypatch.delattr(licenses, "_verified")
    assert licenses._scan(index, pa.array(texts), 0.7).field(
        "licenses"
    ).to_pylist() == [[], []]


def test_handles_empty_table_and_rejects_invalid_template(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df).columns == [*empty_df.columns, "n_words", "licenses"]
    assert scan_licenses(empty_df).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            empty_df, [LicenseTemplate("own", "some words", ("other words",))]
        )
