from __future__ import annotations

import random
import re

import pytest

from classiflora.llm.repeated_text import find_repeats, remove_repeats
from classiflora.llm.tables import read_corpus_table
from classiflora.llm.text_units import Units
from classiflora.session import changed_settings
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

REPEATED_LINE = "This line appears in 𝄞 many documents."


def run_remove_repeats(spark, rows, splitter=Units()) -> dict:
    return {
        row.doc_id: (row.text, row.removed)
        for row in remove_repeats(table(spark, rows), splitter).collect()
    }


def test_keeps_first_occurrence_of_line_ignoring_case_and_whitespace(spark):
    rows = [(3, f"é\n  {REPEATED_LINE.upper().replace(' ', '  ')}\r\nend")]
    rows += [
        (1, f"{REPEATED_LINE}\nOK\n{REPEATED_LINE}"),
        (2, f"{REPEATED_LINE}\nOK"),
        (None, REPEATED_LINE),
    ]
    assert run_remove_repeats(spark, rows) == {
        1: (f"{REPEATED_LINE}\nOK", [(42, 80)]),
        2: ("", [(0, 41)]),
        3: ("é\n  end", [(4, 48)]),
        None: ("", [(0, 38)]),
    }


def test_deduplicates_short_lines(spark):
    rows = [
        (i, f"{prose(i, 60)}\nAll rights reserved.\n{prose(100 + i, 5)}")
        for i in range(3)
    ]
    rows += [(3, "é"), (4, "É"), (5, "All rights reserved. Or not.")]
    expected = (
        dict(rows)
        | {i: f"{prose(i, 60)}\n{prose(100 + i, 5)}" for i in (1, 2)}
        | {4: ""}
    )
    assert {
        doc_id: text for doc_id, (text, _) in run_remove_repeats(spark, rows).items()
    } == expected


def test_paragraphs_match_across_line_wrapping(spark):
    rows = [
        (1, f"{REPEATED_LINE}\n\nfirst"),
        (2, f"second\n \n{REPEATED_LINE.replace(' in ', chr(10) + 'in ')}"),
        (3, f"{REPEATED_LINE}\nthird"),
    ]
    texts = {
        doc_id: text
        for doc_id, (text, _) in run_remove_repeats(
            spark, rows, Units("paragraph")
        ).items()
    }
    assert texts == dict(rows) | {2: "second"}


def test_removes_only_duplicate_passages_within_lines(spark):
    passages = [prose(seed, 50 + seed) for seed in range(40)]
    rows = [
        (i, f"{prose(1000 + i, 5 + i % 60)} {passages[i % 40]} {prose(2000 + i, 30)}")
        for i in range(120)
    ]
    result = run_remove_repeats(spark, rows)
    for doc_id, original in rows:
        text, removed = result[doc_id]
        if doc_id < 40:
            assert (text, removed) == (original, [])
            continue
        ((start, end),) = removed
        assert (
            original[start:end] == passages[doc_id % 40]
            and text == original[:start] + original[end + 1 :]
        )


def test_removes_entire_shared_prefix_or_suffix_when_source_has_exact_duplicates(spark):
    prefix, suffix = prose(1, 70), prose(2, 70)
    source = f"{prefix} {prose(3, 90)} {suffix}"
    rows = [
        (1, source),
        (2, source),
        (3, f"{prefix} {prose(4, 40)}"),
        (4, f"{prose(5, 40)} {suffix}"),
    ]
    texts = {
        doc_id: text for doc_id, (text, _) in run_remove_repeats(spark, rows).items()
    }
    assert texts == {1: source, 2: "", 3: prose(4, 40), 4: prose(5, 40)}


def test_preserves_coincidentally_matching_words_in_adjacent_lines(spark):
    before, after = (
        [f"The {prose(seed + i, 30)} it." for i in range(2)] for seed in (10, 20)
    )
    rows = [(i, f"{before[i]}\n{prose(1, 80)}\n{after[i]}") for i in range(2)]
    assert run_remove_repeats(spark, rows)[1][0] == f"{before[1]}\n{after[1]}"


def test_keeps_only_first_window_of_self_repeating_text(spark):
    rows = [
        (i, f"{prose(i, 40)} {'ha ' * (60 + 13 * i)}{prose(100 + i, 40)}")
        for i in range(12)
    ]
    expected = {
        i: f"{prose(i, 40)} {'' if i else 'ha ' * 26}{prose(100 + i, 40)}"
        for i in range(12)
    }
    assert {
        doc_id: text for doc_id, (text, _) in run_remove_repeats(spark, rows).items()
    } == expected


def find_words_in_repeated_ngrams(
    rows: list[tuple[int, str]], ngram_size: int
) -> set[tuple[int, int]]:
    """Return the (doc_id, offset) of each word in an n-gram that has already occurred."""
    seen, positions = set(), set()
    for doc_id, text in sorted(rows):
        words = list(re.finditer(r"\S+", text))
        for ngram in zip(*(words[offset:] for offset in range(ngram_size))):
            normalised = tuple(word[0].casefold() for word in ngram)
            if normalised in seen:
                positions.update((doc_id, word.start()) for word in ngram)
            seen.add(normalised)
    return positions


def test_overlapping_excerpts_stay_within_reference_bounds_regardless_of_batch_size(
    spark,
):
    rng = random.Random(3)
    source = prose(1, 3000).split()
    rows = [(0, " ".join(source))]
    for doc_id in range(1, 150):
        first, second = (
            " ".join(source[rng.randrange(2900) :][: rng.randint(10, 120)])
            for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                f"{prose(1000 + doc_id, doc_id % 3)} {first} {prose(2000 + doc_id, 2)} {second}",
            )
        )

    def find_removed_words(batch_size: int) -> set[tuple[int, int]]:
        with changed_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
        ):
            spans = collect_sorted_rows(
                find_repeats(table(spark, rows)), "doc_id", "start", "end"
            )
        word_pattern = re.compile(r"\S+")
        return {
            (span_doc_id, match.start())
            for span_doc_id, start, end in spans
            for match in word_pattern.finditer(rows[span_doc_id][1], start, end)
        }

    removed = find_removed_words(1000)
    assert (
        find_words_in_repeated_ngrams(rows, 50)
        <= removed
        <= find_words_in_repeated_ngrams(rows, 26)
    )
    assert removed == find_removed_words(1)


def test_handles_edge_case_rows(spark, either_plan):
    long_text = prose(1, 100_000)
    short_text = prose(2, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
        (5, long_text),
        (6, short_text),
        (6, short_text),
        (7, "ha " * 520),
    ]
    rows += [(i, REPEATED_LINE) for i in range(100, 400)]
    result = remove_repeats(with_clashing_columns(table(spark, rows))).collect()
    assert len(result) == len(rows)
    assert_clashing_columns_unchanged(result)
    expected = (
        dict(rows)
        | dict.fromkeys([5, *range(101, 400)], "")
        | {7: " ".join(["ha"] * 26)}
    )
    assert {row.doc_id: row.text for row in result} == expected
    assert remove_repeats(table(spark, [])).isEmpty()


def test_duplicate_lines_in_sample_documents_match_reference(spark, data_root):
    seen, expected = set(), []
    for doc in sorted(
        read_parquet_rows(data_root / "sf0.01", "documents"),
        key=lambda doc: doc["doc_id"],
    ):
        for line in re.finditer(r"\S(?:.*\S)?", doc["text"]):
            normalised = " ".join(line[0].casefold().split())
            if normalised in seen:
                expected.append((doc["doc_id"], *line.span()))
            seen.add(normalised)
    docs = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    assert (
        expected
        and collect_sorted_rows(
            find_repeats(docs, Units(passage_words=None)), "doc_id", "start", "end"
        )
        == expected
    )


def test_rejects_unknown_unit():
    with pytest.raises(ValueError):
        Units("sentence")
