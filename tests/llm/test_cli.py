from __future__ import annotations

import os

import pytest

from classiflora.llm.cli import main
from classiflora.llm.queries import VOCABULARY_FILE
from tests.llm.support import prose, read_parquet_rows, table
from tests.support import collect_sorted_rows

LICENCE_NOTICE = "Released under the MIT License."


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner. Each output table is named after its command, so commands can be chained."""

    def run_command(command, source, *options):
        main(
            [
                command,
                "--input",
                str(tmp_path / source),
                "--dest",
                str(tmp_path / command),
                *map(str, options),
            ]
        )
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_commands_convert_pages_to_batches_end_to_end(spark, run, tmp_path, vocabulary):
    # The password is fake test data.
    pages = [
        (1, f"<p>{prose(1, 80)}<p>{LICENCE_NOTICE}"),
        (2, f"<div><p>{prose(1, 80)}<p>{LICENCE_NOTICE}</div>"),
        (3, prose(3, 80)),
    ]
    pages += [(4, f"<p>{prose(4, 80)}<p>{LICENCE_NOTICE}<p>password = not-a-real-one")]
    table(spark, pages, "page_id", "html").write.parquet(str(tmp_path / "pages"))
    table(spark, [(1, prose(3, 12))], "item_id").write.parquet(str(tmp_path / "items"))

    run("extract", "pages")
    assert collect_sorted_rows(run("licences", "extract"), "doc_id", "licence") == [
        (1, "MIT"),
        (2, "MIT"),
        (3, None),
        (4, "MIT"),
    ]
    assert collect_sorted_rows(run("fingerprint", "extract"), "doc_id", "n_near") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]
    run("deduplicate", "extract")
    run("trim-repeats", "deduplicate")
    run("decontaminate", "trim-repeats", "--benchmark", tmp_path / "items")
    expected = [
        (1, f"{prose(1, 80)}\n{LICENCE_NOTICE}"),
        (4, f"{prose(4, 80)}\npassword = [REDACTED]"),
    ]
    assert (
        collect_sorted_rows(run("redact", "decontaminate"), "doc_id", "text")
        == expected
    )

    run(
        "count-tokens",
        "redact",
        "--vocabulary",
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
    sequences = run(
        "pack", "count-tokens", "--max_length", 64, "--token_budget", 256
    ).collect()
    assert max(row.n_tokens for row in sequences) == 64
    assert sum(row.n_tokens for row in sequences) == sum(
        vocabulary.count(text for _, text in expected)
    )


def test_filter_quality_uses_saved_classifier(run, tmp_path, data_root):
    data_dir = data_root / "sf0.01"
    model_args = ("--model", tmp_path / "model")
    thresholds_df = run(
        "fit-quality",
        data_dir / "documents.parquet",
        "--labels",
        data_dir / "labels.parquet",
        *model_args,
    )
    assert thresholds_df.columns == ["lang", "threshold"]
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            run("filter-quality", data_dir / "documents.parquet", *model_args), "doc_id"
        )
    }
    labels = read_parquet_rows(data_dir, "labels")
    good_retained, bad_retained = (
        [
            label["doc_id"] in retained_ids
            for label in labels
            if label["quality"] == rating
        ]
        for rating in (1, 0)
    )
    assert sum(good_retained) >= 0.99 * len(good_retained) and sum(
        bad_retained
    ) <= 0.15 * len(bad_retained)


@pytest.mark.parametrize("command", ["deduplicate", "fingerprint"])
def test_command_does_not_overwrite_input(spark, run, tmp_path, command):
    table(spark, [(1, "text")]).write.parquet(str(tmp_path / command))
    with pytest.raises(FileExistsError):
        run(command, command)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / command)), "doc_id", "text"
    ) == [(1, "text")]
