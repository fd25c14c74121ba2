"""Test the containment join against a brute-force reference, and license detection on synthetic texts."""

import random
import re
from fractions import Fraction

import pytest

from riskloom.llm.license_texts import LICENSE_PHRASES
from riskloom.llm.licenses import containment_join, scan_licenses
from riskloom.llm.queries import document_licenses, read_table
from tests.llm.corpora import with_conflicting_columns, documents, prose
from tests.support import get_executed_plan, create_df, values


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(30)]

    def sample_tokens(max_size: int) -> set[str]:
        return set(
            rng.choices(
                vocabulary, [1 / (n + 1) for n in range(30)], k=rng.randint(0, max_size)
            )
        )

    templates = [sample_tokens(18) for _ in range(25)]
    blocks = [sample_tokens(60) | {"other"} for _ in range(300)]
    expected = [
        (block_id, template_id, len(template & block) / len(template))
        for block_id, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if template
        and Fraction(len(template & block), len(template)) >= Fraction(str(threshold))
    ]
    blocks_df = create_df(
        spark,
        "block int, tokens array<string>",
        [(n, sorted(block)) for n, block in enumerate(blocks)],
    )
    joined_df = containment_join(
        blocks_df, [("label", " ".join(template)) for template in templates], threshold
    )
    assert (
        expected and values(joined_df, "block", "template", "containment") == expected
    )


def test_detects_reworded_and_line_wrapped_notices(spark):
    expected = {
        "Intro.\n * PERMISSION is hereby granted, free of charge, to anyone obtaining a copy\n * of this software and "
        "associated documentation files, to deal\n * in the Software without restriction.": [
            "mit"
        ],
        "Use it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation.": ["lgpl"],
        "Licensed under CC BY-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
            "cc-by-sa",
        ],
        "All of them came.\nRights were read.\nSeats were reserved.": [],
        "Released under the usual license.": [],
    }
    results = values(
        scan_licenses(documents(spark, [*expected])),
        "doc_id",
        "labels",
        "score",
        "notices",
    )
    assert [row[1] for row in results] == [*expected.values()]
    assert [row[2] for row in results] == [22 / 24, 1, 1, 0, 0]
    assert [(notice["block"], notice["label"]) for notice in results[0][3]] == [
        (1, "mit")
    ]
    assert [notice["label"] for notice in results[1][3]] == ["agpl", "gpl", "lgpl"]


def test_ignores_scattered_words_of_short_notices(spark):
    expected = {
        "All guests have equal rights, and a table is reserved for them.": [],
        "The MIT team released a study on drivers under the age of 18 without a license.": [],
        f"{prose(50, 1)} © 2025, all rights reserved, {prose(50, 2)}": [
            "all-rights-reserved"
        ],
        "It is licensed under the CC BY-NC terms.": ["cc-by", "cc-by-nc"],
    }
    assert [
        row[1]
        for row in values(
            scan_licenses(documents(spark, [*expected])), "doc_id", "labels"
        )
    ] == [*expected.values()]


def test_notices_match_brute_force_sliding_window(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(14)]
    templates = [rng.choices(vocabulary[:10], k=rng.randint(1, 9)) for _ in range(12)]
    blocks = [rng.choices(vocabulary, k=rng.randint(1, 40)) for _ in range(80)]

    def compute_containment(block: list[str], template: list[str]) -> float:
        windows = (
            block[i : i + len(template) + len(template) // 4] for i in range(len(block))
        )
        return max(len({*window} & {*template}) for window in windows) / len(
            {*template}
        )

    docs = documents(spark, [*map(" ".join, blocks)])
    scanned_df = scan_licenses(
        docs,
        {},
        [("label", " ".join(template)) for template in templates],
        threshold=0.75,
    )
    for block, (_, notices) in zip(
        blocks, values(scanned_df, "doc_id", "notices"), strict=True
    ):
        scores = enumerate(
            compute_containment(block, template) for template in templates
        )
        assert [(n["template"], n["containment"]) for n in notices] == [
            pair for pair in scores if pair[1] >= 0.75
        ]


def test_handles_edge_case_rows(spark):
    duplicate_row = (2, "cc CC-by\n\nMIT.\nLicense, mit licenseé")
    rows = [
        (None, "Apache_License"),
        (0, None),
        (1, ""),
        duplicate_row,
        duplicate_row,
        (3, f"{prose(20_000, 1)} cc by"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "labels", "mentions")
    )
    assert values(
        scanned_df, "doc_id", "n_words", "mentions.word", "labels", "score"
    ) == [
        (None, 2, [0], ["apache"], 1),
        (0, 0, [], [], 0),
        (1, 0, [], [], 0),
        *[(2, 7, [1, 3], ["cc-by", "mit"], 1)] * 2,
        (3, 180_002, [180_000], ["cc-by"], 1),
    ]
    assert values(scan_licenses(documents(spark, []))) == []
    assert values(
        scan_licenses(documents(spark, ["cc by"]), phrases={}, templates=[]), "labels"
    ) == [([],)]


def test_query_finds_every_phrase(spark, small):
    def summarize_mentions(text: str) -> tuple:
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
        matches = {
            i: label
            for i in range(len(tokens))
            for phrase, label in phrases
            if tokens[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted({*matches.values()}))
        return (
            len(tokens),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    report_df = document_licenses(spark, small)
    assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(report_df))
    rows = values(report_df)
    texts = values(read_table(spark, small, "documents"), "doc_id", "text")
    assert [row[:6] for row in rows] == [
        (doc_id, *summarize_mentions(text)) for doc_id, text in texts
    ]
    assert all({*row[5].split(",")} <= {"", *row[6].split(",")} for row in rows)
    assert {"all-rights-reserved", "cc-by,cc-by-nc"} <= {row[6] for row in rows}
