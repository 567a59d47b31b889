from __future__ import annotations

import random
import re
from collections import Counter

from classiflora.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from classiflora.llm.queries import benchmark_decontamination
from classiflora.llm.queries_sql import BENCHMARK_DECONTAMINATION
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    assert_native_plan,
    prose,
    run_duckdb_query,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_ngram_search(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[int]]:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + length] in ngrams
        ):
            matched_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def test_find_contamination_matches_reference_search(spark, either_plan):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    items = [(i % 9, generate_text(2 + i)) for i in range(12)] + [
        (None, generate_text(3)),
        (20, None),
        (21, "?!"),
    ]
    docs = [(i, generate_text(i % 40)) for i in range(150)] + [(200, None)]
    result_df = find_contamination(
        table(spark, docs), table(spark, items, "item_id"), window_words=4
    )
    assert_native_plan(result_df)
    expected = [
        (doc_id, *reference_ngram_search(text, items, 4)) for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_drop_and_cut_handle_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    nine_words = BENCHMARK_ITEM.rsplit(" ", 2)[0]
    rows = [
        (1, None),
        (2, ""),
        (3, f"(é) {BENCHMARK_ITEM.upper()}! Rest."),
        (4, nine_words),
        (4, nine_words),
        (None, "clean"),
    ]
    rows += [
        (None, f"- {BENCHMARK_ITEM}"),
        (5, f"{long_text} {BENCHMARK_ITEM} end"),
        (6, f"{BENCHMARK_ITEM}. " * 5000),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    benchmark_df = with_clashing_columns(
        table(spark, [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)], "item_id")
    )
    clean_rows = [(1, None), (2, ""), (4, nine_words), (4, nine_words), (None, "clean")]

    retained_rows = drop_contaminated(docs_df, benchmark_df).collect()
    trimmed_rows = cut_contamination(docs_df, benchmark_df).collect()
    assert Counter(row[:2] for row in retained_rows) == Counter(clean_rows)
    expected_trimmed = [
        (3, "(é) Rest."),
        (None, "- "),
        (5, f"{long_text} end"),
        (6, ""),
    ]
    assert Counter(row[:2] for row in trimmed_rows) == Counter(
        clean_rows + expected_trimmed
    )
    assert_clashing_columns_unchanged(retained_rows + trimmed_rows)


def test_handles_empty_tables(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, BENCHMARK_ITEM)], "item_id")
    ).isEmpty()
    assert (
        drop_contaminated(
            table(spark, [(1, BENCHMARK_ITEM)]), table(spark, [], "item_id")
        ).count()
        == 1
    )


def test_sample_documents_match_reference_sql(spark, data_root):
    actual = benchmark_decontamination(spark, str(data_root / "sf0.01")).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(
        actual, run_duckdb_query(BENCHMARK_DECONTAMINATION, data_root / "sf0.01")
    )
