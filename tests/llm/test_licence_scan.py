from __future__ import annotations

import random

import pytest

from classiflora.llm.licence_passages import MAX_GAP_WORDS
from classiflora.llm.licence_scan import scan_licences
from classiflora.llm.licence_templates import default_templates, read_templates
from classiflora.llm.queries import licence_scan
from tests.llm.support import (
    assert_native_plan,
    prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "licence string, text string"
# The copyright holder is fictitious.
ISC_HEADER = """# Copyright (c) 2021 Some Company
# Permission to use, copy, modify, and/or distribute this software for any
# purpose with or without fee is hereby granted, provided that the above
# copyright notice and this permission notice appear in all copies."""
BSD_FILE = """Copyright (c) 2021 Some Company

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
BSD_THIRD_CLAUSE = """
* Neither the name of Some Company nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""


def dice(left: str, right: str) -> float:
    a, b = (set(zip(text.split(), text.split()[1:])) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def reference_template_matches(
    text: str, templates: list[tuple[str, str]], min_coverage: float
) -> list[str]:
    """Return the passages that match any template, using a pure-Python trigram search."""
    words, spans = text.split(), []
    for template_words in (template.split() for _, template in templates):
        trigrams, runs = (
            set(zip(template_words, template_words[1:], template_words[2:])),
            [],
        )
        for position in (
            i for i in range(len(words)) if tuple(words[i : i + 3]) in trigrams
        ):
            if not runs or position - runs[-1][-1] - 3 > MAX_GAP_WORDS:
                runs.append([])
            runs[-1].append(position)
        spans += [
            [run[0], run[-1] + 3]
            for run in runs
            if len(run) / len(trigrams) >= min_coverage
        ]
    merged_spans = []
    for start, end in sorted(spans):
        if not merged_spans or start >= merged_spans[-1][1]:
            merged_spans.append([start, end])
        merged_spans[-1][1] = max(merged_spans[-1][1], end)
    return [" ".join(words[start:end]) for start, end in merged_spans]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_filtering_has_no_false_negatives(spark, either_plan, min_dice):
    rng = random.Random(1)
    templates = [(f"L{i:02d}", prose(i % 4, 3 + 3 * i)) for i in range(16)] + [
        ("A-tie", prose(1, 6))
    ]
    docs = [
        (i, f"{prose(i % 4, rng.randint(2, 70))} {prose(100 + i, rng.randint(0, 6))}")
        for i in range(300)
    ]
    expected = []
    for doc_id, text in docs:
        candidates = [text, *reference_template_matches(text, templates, min_dice)]
        negated_score, licence = min(
            (-dice(candidate, template), licence)
            for licence, template in templates
            for candidate in candidates
        )
        expected.append(
            (doc_id, licence, -negated_score)
            if -negated_score >= min_dice
            else (doc_id, None, None)
        )
    result_df = scan_licences(
        table(spark, docs), spark.createDataFrame(templates, SCHEMA), min_dice
    )
    assert collect_sorted_rows(result_df, "doc_id", "licence", "dice") == expected


@pytest.mark.parametrize("prefix_bigrams", [0, 1000])
def test_prefix_filtering_keeps_all_sentence_matches(
    spark, monkeypatch, prefix_bigrams
):
    monkeypatch.setattr(
        "classiflora.llm.licence_scan._MAX_PREFIX_BIGRAMS", prefix_bigrams
    )
    rng = random.Random(2)
    templates = [(f"L{i}", prose(i, 4 + 3 * i)) for i in range(8)]
    docs, expected = [], []
    for doc_id in range(300):
        licence, template = rng.choice(templates)
        excerpt = " ".join(template.split()[rng.randint(0, 2) :][: rng.randint(2, 30)])
        docs.append(
            (doc_id, f"{prose(100, 40)}\n{prose(101, 40)}. {excerpt}! {prose(102, 40)}")
        )
        expected.append((doc_id, [licence] if dice(excerpt, template) >= 0.8 else []))
    result_df = scan_licences(
        table(spark, docs), spark.createDataFrame(templates, SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "licences") == expected


def test_locates_notices_in_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    notice = "RELEASED under the MIT licence!"
    rows = [(1, None), (2, ""), (3, "word"), (4, f"𝄞\n{notice}\n{long_text}")]
    rows += [(None, "Copyright 2020 Some Company. All rights reserved.")]
    rows += [(5, f"{ISC_HEADER}\n#\n{prose(2, 200)}")] * 2 + [
        (6, "MIT is a university, and a licence is a permit.")
    ]
    result_df = scan_licences(
        with_clashing_columns(table(spark, rows)), default_templates(spark)
    )
    assert_native_plan(result_df)
    assert collect_sorted_rows(result_df, "doc_id", "matches") == [
        (None, [(0, 49, "LicenseRef-All-Rights-Reserved", 1.0)]),
        *((doc_id, []) for doc_id in (1, 2, 3)),
        (4, [(2, 2 + len(notice), "MIT", 1.0)]),
        (5, [(0, len(ISC_HEADER), "ISC", 1.0)]),
        (6, []),
    ]


def test_locates_inline_notices(spark):
    notice = "Released under the MIT License"
    rights_notice = "All rights reserved."
    prefix = f"𝄞\n{prose(1, 300)}. "
    rows = [
        (1, f"{prefix}{notice}. {prose(2, 300)}"),
        (2, f"{notice}. {rights_notice}"),
        (3, f"Home | {notice} | Contact us"),
    ]
    rows += [
        (4, "// SPDX-License-Identifier: GPL-2.0-only\nint main;"),
        (5, "SPDX-License-Identifier: Zlib"),
    ]
    rows += [(6, f"{prose(3, 20)}. {notice}. " * 2000)]
    texts = dict(rows)
    result_rows = scan_licences(table(spark, rows), default_templates(spark)).collect()
    matches_by_id = {
        row.doc_id: [
            (match.licence, texts[row.doc_id][match.start : match.end].strip(" ."))
            for match in row.matches
        ]
        for row in result_rows
    }
    assert matches_by_id == {
        1: [("MIT", notice)],
        2: [("MIT", notice), ("LicenseRef-All-Rights-Reserved", rights_notice[:-1])],
        3: [("MIT", notice)],
        4: [("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only")],
        5: [],
        6: [("MIT", notice)] * 2000,
    }


def test_detects_licences_across_paragraphs_and_inside_sentences(spark, either_plan):
    bsd2_text = BSD_FILE.format(third_clause="")
    bsd3_text = BSD_FILE.format(third_clause=BSD_THIRD_CLAUSE)
    filler = prose(1, 300)
    notice = "released under the MIT Licence"
    rows = [
        (1, f"{bsd2_text}\n{filler}"),
        (2, f"{bsd3_text}\n{filler}"),
        (3, " ".join(f"{filler}. {bsd3_text} {filler}".split())),
    ]
    rows += [
        (None, f" 𝄞 This tool is {notice}, as is everything else that we make.")
    ] * 2
    rows += [
        (4, f"Copyright 2021 Some Company, {notice}"),
        (5, "This work is licensed under the terms of our shop."),
    ]
    result_df = scan_licences(table(spark, rows), default_templates(spark))
    expected = [
        (None, ["MIT"]),
        (1, ["BSD-2-Clause"]),
        (2, ["BSD-3-Clause"]),
        (3, ["BSD-3-Clause"]),
        (4, ["MIT"]),
    ]
    actual = collect_sorted_rows(result_df, "doc_id", "licences", "matches")
    assert [row[:2] for row in actual] == [*expected, (5, [])]
    assert actual[0][2] == [(16, 16 + len(notice), "MIT", 1.0)]


def test_reads_templates_from_directory_and_handles_empty_tables(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(
        f"{prose(1, 40)}\n\n{prose(2, 40)}", encoding="utf-8"
    )
    docs_df = table(spark, [(1, f"{prose(1, 40)}\n\n{prose(2, 35)}")])
    templates_df = read_templates(spark, str(tmp_path))
    assert collect_sorted_rows(scan_licences(docs_df, templates_df), "licences") == [
        (["Own-1.0"],)
    ]
    invalid_templates_df = spark.createDataFrame(
        [(None, "a b"), ("x", None), ("y", "word")], SCHEMA
    )
    assert collect_sorted_rows(
        scan_licences(docs_df, invalid_templates_df), "licence", "licences"
    ) == [(None, [])]
    assert scan_licences(table(spark, []), templates_df).isEmpty()


def test_detects_licences_in_sample_documents(spark, data_root):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    docs = read_parquet_rows(data_root / "sf0.01", "documents")
    expected = [
        (
            doc["doc_id"],
            [licence for licence, notice in notices.items() if notice in doc["text"]],
        )
        for doc in docs
    ]
    assert collect_sorted_rows(
        licence_scan(spark, str(data_root / "sf0.01")), "doc_id", "licences"
    ) == sorted(expected)
