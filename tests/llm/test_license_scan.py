"""Test that licenses are detected regardless of formatting and that pruning drops no matches."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hireloom.llm import queries
from hireloom.llm.license_scan import LicenseMatcher, normalize_words, scan_licenses
from hireloom.llm.license_templates import (
    MIT_TEXT,
    RIGHTS_RESERVED,
    LicenseTemplate,
    common_templates,
    read_templates,
)
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_by_key, records

MATCHER = LicenseMatcher(common_templates(), 0.8)
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_every_template_is_its_own_best_match():
    for template in common_templates():
        best_match = MATCHER.find(
            f"Some words before.\n{template.text}\nAnd some after."
        )[0]
        assert best_match == (template.license, 1.0, 19, 19 + len(template.text))


def test_finds_span_of_modified_license_in_comment():
    comment = MIT_TEXT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "WE").replace(
        "\n", "\n * "
    )
    text = f"{random_text(500, 1)}\n{comment}\n */\n{random_text(500, 2)}"
    ((license_id, dice, start, end),) = MATCHER.find(text)
    assert (license_id, text[start:end]) == ("MIT", comment)
    assert 0.9 < dice < 1


@pytest.mark.parametrize(
    "text",
    [
        "This work is licensed under the Example License.",
        "This work is licensed under the GNU General Public License, version 1.",
        "Doctors must be licensed under the law of the state.",
        MIT_TEXT[:300],
    ],
)
def test_unknown_licenses_and_fragments_do_not_match(text):
    assert MATCHER.find(text) == []


def test_identifies_reformatted_full_license_with_copyright_header():
    long_templates = [
        template for template in common_templates() if len(template.text) > 1_000
    ]
    assert len({template.license for template in long_templates}) >= 15
    for license_id, text, _ in long_templates:
        words = text.split()
        del words[len(words) // 2 :: 97]
        lines = (" ".join(words[i : i + 17]) for i in range(0, len(words), 17))
        reformatted = "\n# ".join(
            ["Copyright 2020 Example Ltd. All rights reserved.", *lines]
        )
        detected_licenses = dict.fromkeys(
            match.license for match in MATCHER.find(reformatted)
        )
        assert list(detected_licenses) == [license_id, RIGHTS_RESERVED]


def test_detects_multiple_licenses_in_spdx_expression():
    matches = MATCHER.find(
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only */"
    )
    assert sorted(match.license for match in matches) == [
        "Apache-2.0",
        "GPL-2.0",
        "MIT",
    ]


def test_query_matches_brute_force(spark, tmp_path):
    templates = common_templates()
    bigrams = [
        Counter(pairwise(normalize_words(template.text))) for template in templates
    ]
    sizes = [counts.total() for counts in bigrams]
    required_words = [normalize_words(t.key) for t in templates]

    def scan_without_pruning(lines):
        candidates, matched_lines, matches = [], set(), []
        for start_line, end_line in combinations(range(len(lines) + 1), 2):
            words = normalize_words(" ".join(lines[start_line:end_line]))
            passage_bigrams = Counter(pairwise(words))
            for template_idx, template_bigrams in enumerate(bigrams):
                dice = (
                    2
                    * (passage_bigrams & template_bigrams).total()
                    / (len(words) - 1 + sizes[template_idx])
                )
                if dice >= 0.8 and set(required_words[template_idx]) <= set(words):
                    candidates.append(
                        (-dice, -len(words), start_line, template_idx, end_line)
                    )
        for *_, start_line, template_idx, end_line in sorted(candidates):
            if matched_lines.isdisjoint(range(start_line, end_line)):
                matched_lines.update(range(start_line, end_line))
                start, end = (
                    sum(len(line) + 1 for line in lines[:i])
                    for i in (start_line, end_line)
                )
                matches.append(f"{templates[template_idx].license}:{start}:{end - 1}")
        return ",".join(
            sorted(matches, key=lambda match: match.startswith(RIGHTS_RESERVED))
        )

    rng = random.Random(2)
    notices = [t.text for t in templates if len(t.text) < 150 and "SPDX" not in t.text]
    line_pool = [
        *notices,
        *(f"Only {notice}" for notice in notices),
        *["All rights", "reserved", "Hi"] * 99,
    ]
    doc_lines = [rng.choices(line_pool, k=4) for _ in range(30)]
    table = pa.table(
        {
            "doc_id": range(len(doc_lines)),
            "text": ["\n".join(lines) for lines in doc_lines],
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = collect_by_key(queries.licenses(spark, str(tmp_path)), "doc_id", "matches")
    assert actual == dict(enumerate(map(scan_without_pruning, doc_lines)))


def brute_force_best_match(lines, templates, threshold):
    scores = [0]
    for start_line, end_line in combinations(range(len(lines) + 1), 2):
        bigrams = Counter(
            pairwise(normalize_words(" ".join(lines[start_line:end_line])))
        )
        for template in templates:
            template_bigrams = Counter(pairwise(normalize_words(template.text)))
            scores.append(
                2
                * (bigrams & template_bigrams).total()
                / (bigrams.total() + template_bigrams.total())
            )
    return [max(scores)] if max(scores) >= threshold else []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_best_score_matches_brute_force(threshold):
    rng = random.Random(1)

    def make_random_phrase(max_words):
        return " ".join(rng.choices("abc", k=rng.randint(1, max_words)))

    for _ in range(300):
        templates = [
            LicenseTemplate(str(i), f"{make_random_phrase(12)} a") for i in range(3)
        ]
        lines = [make_random_phrase(5) for _ in range(6)]
        matches = LicenseMatcher(templates, threshold).find("\n".join(lines))
        assert [match.dice for match in matches[:1]] == brute_force_best_match(
            lines, templates, threshold
        )


def test_query_detects_notices_in_example_data(spark, example_data):
    data_dir = example_data("sf0.01")
    results_by_id = collect_by_key(
        queries.licenses(spark, data_dir), "doc_id", "license", "matches"
    )
    for row in records(f"{data_dir}/documents.parquet"):
        best_license, matches = results_by_id[row["doc_id"]]
        for line in NOTICES.keys() & set(row["text"].split("\n")):
            assert f"{NOTICES[line]}:" in matches
        assert (
            best_license is None
            or "icense" in row["text"].lower()
            or "reserved" in row["text"].lower()
        )
    assert {best_license for best_license, _ in results_by_id.values()} == {
        None,
        *NOTICES.values(),
    }


def test_scans_edge_case_rows_with_templates_from_directory(spark, tmp_path):
    for license_id in ("Own-1.0", "Twin-1.0"):
        (tmp_path / f"{license_id}.txt").write_text("Use it as you please")
    long_text = "line\n" * 200_000 + "USE IT, AS YOU PLEASE!"
    df = documents(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)])
    df = with_conflicting_columns(df).selectExpr("*", "1 AS licenses")
    expected_match = {
        "license": "Own-1.0",
        "dice": 1.0,
        "start": 1_000_000,
        "end": len(long_text),
    }
    scanned_df = scan_licenses(df, read_templates(tmp_path))
    assert [row["licenses"] for row in records(scanned_df)] == [
        [],
        [],
        [expected_match],
        [expected_match],
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
