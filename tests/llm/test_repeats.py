"""Tests that line and passage deduplication keeps only the first occurrence."""

from collections import Counter
from random import Random

from pyspark.sql.functions import expr

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.measuring import measured
from tillsight.llm import jobs
from tillsight.llm.repeats import (
    LINE_PATTERN,
    PARAGRAPH_PATTERN,
    RepeatConfig,
    remove_repeats,
)


def test_line_deduplication_matches_sequential_reference(big_spark):
    rng = Random(3)
    line_pool = [generate_text(rng, rng.randint(1, 6)) for _ in range(150)]
    formatters = (str, str.upper, lambda line: f" {line.replace(' ', '  ')}\r")
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line) for line in rng.choices(line_pool, k=5)
            ),
        )
        for doc_id in range(80)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        unique_lines = []
        for line in text.splitlines(keepends=True):
            unique_lines += (
                [] if (normalized := tuple(line.lower().split())) in seen else [line]
            )
            seen.add(normalized)
        expected.append((doc_id, "".join(unique_lines)))

    actual = remove_repeats(
        documents(big_spark, rows + make_edge_case_rows()),
        RepeatConfig((LINE_PATTERN,), 1),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        expected + make_edge_case_rows()
    )
    assert_conflicting_columns_unchanged(actual)


def test_removes_only_long_duplicates_and_reports_offsets(spark):
    rng = Random(4)
    passage = "".join(f"{generate_text(rng, 9)}. " for _ in range(6))
    original = f"Thank you.\n{generate_text(rng, 20)}. {passage}The end"
    partial_copy = f"Café 😀 talk. {passage}Goodbye\nThank you."
    rows = [(1, original), (2, partial_copy), (3, original), (None, original)]
    actual = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert (actual[1].text, actual[1].removed) == (original, [])
    assert actual[2].text == "Café 😀 talk. Goodbye\nThank you."
    assert [tuple(span) for span in actual[2].removed] == [(13, 13 + len(passage), 1)]
    assert actual[3].text == actual[None].text == ""


def test_removes_duplicate_passages_that_start_and_end_mid_sentence(spark):
    rng = Random(5)
    sentence = generate_text(rng, 22)
    passages = [
        f"{generate_text(rng, 15)}. {sentence}. {generate_text(rng, 16)}",
        generate_text(rng, 25),
    ]
    short_passage = generate_text(rng, 24)
    rows = [(0, f"{sentence}. Elsewhere first")]
    for index, passage in enumerate([*passages, short_passage]):
        rows += [
            (1 + index, f"So {passage} then"),
            (11 + index, f"É 😀 {passage.upper()}\nend"),
        ]
    actual = {
        row.doc_id: row.text for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {11: "É 😀 \nend", 12: "É 😀 \nend"}


def test_empties_short_documents_containing_only_duplicates(spark):
    short_text = "\nSee you. Take care.\nBye\n"
    rows = [
        (1, short_text),
        (2, short_text),
        (3, "Bye\nTake care.\n"),
        (4, "Bye\nfor now\nTake care."),
    ]
    actual = {
        row.doc_id: row.text for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {2: "", 3: ""}


def test_passage_deduplication_matches_sliding_window_reference(big_spark):
    rng = Random(6)
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 120), vocabulary=3))
        for doc_id in range(60)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        words, duplicate_indices = text.split(), set()
        for start in range(len(words) - 7):
            if (window := tuple(words[start : start + 8])) in seen:
                duplicate_indices.update(range(start, start + 8))
            seen.add(window)
        expected[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]

    actual = remove_repeats(
        documents(big_spark, rows), RepeatConfig((), passage_words=8)
    ).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected


def test_keeps_paragraph_by_best_rank_then_lowest_id(spark):
    docs_df = documents(spark, [(n, f"own {n}\n\nshared\nlines") for n in range(4)])
    rank = expr("CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE 2 END")
    actual = remove_repeats(
        docs_df, RepeatConfig((PARAGRAPH_PATTERN,), 1), rank
    ).collect()
    assert [row.doc_id for row in actual if "shared" in row.text] == [2]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_character_counts_reconcile_with_input(spark, small_dir):
    deduplicated_df = jobs.repeats_removed(spark, small_dir)
    sizes_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "n_chars"
    )
    rows = deduplicated_df.join(sizes_df, "doc_id").collect()
    assert len(rows) == sizes_df.count() and any(row.removed_chars for row in rows)
    assert all(len(row.text) + row.removed_chars == row.n_chars for row in rows)


def test_rare_lines_are_shuffled_once_and_deduplicated_like_frequent_lines(big_spark):
    rng = Random(11)
    unique_texts = [
        "".join(f"{generate_text(rng, 8)}\n" for _ in range(50)) for _ in range(40)
    ]
    rows = [
        (doc_id, text + "Read on\n" * 6) for doc_id, text in enumerate(unique_texts)
    ]
    rows.append((40, unique_texts[7] + "Farewell"))
    with measured(big_spark) as metrics:
        actual = remove_repeats(
            documents(big_spark, rows), RepeatConfig((LINE_PATTERN,), 1, None)
        ).collect()
    actual.sort(key=lambda row: row.doc_id)
    assert [row.text for row in actual] == [
        unique_texts[0] + "Read on\n",
        *unique_texts[1:],
        "Farewell",
    ]
    assert [row.removed[0].first_id for row in actual] == [0] * 40 + [7]
    assert metrics["shuffled"] < 1.7 * 40 * 56
