"""Tests that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillsight.llm import jobs
from tillsight.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contamination,
)

SEEDS = SpacedSeeds()


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def has_overlap(doc_text: str | None, item_text: str | None) -> bool:
    doc_words, item_words = (
        re.findall("[a-z]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    width = min(SEEDS.window, len(item_words))
    max_mismatches = SEEDS.tolerance(width)
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + width], item_words[j : j + width]))
        <= max_mismatches
        for j in range(len(item_words) - width + 1)
        for i in range(len(doc_words) - width + 1)
    )


@pytest.mark.parametrize(
    "seeds", [SEEDS, SpacedSeeds(block_words=25)], ids=["whole", "in blocks"]
)
def test_finds_exactly_the_overlaps_within_tolerance(big_spark, seeds):
    rng = Random(1)
    items = [
        (item_id, generate_text(rng, n_words))
        for item_id, n_words in enumerate([30, 13, 16, 9, 4])
    ]
    rows = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for position in rng.sample(range(len(words)), rng.randint(0, len(words) // 2)):
            words[position] = "other"
        padding = generate_text(rng, rng.choice([0, 5])), generate_text(
            rng, rng.choice([0, 5])
        )
        rows.append((doc_id, f"{padding[0]} {', '.join(words).upper()}\n{padding[1]}"))
    rows += [(None, items[0][1]), (500, items[1][1]), (500, items[1][1])]
    expected = [
        (doc_id, tuple(item_id for item_id, item in items if has_overlap(text, item)))
        for doc_id, text in rows
    ]
    assert 50 < sum(bool(item_ids) for _, item_ids in expected) < 150

    edge_case_items = [(7, None), (8, ""), (9, items[0][1]), items[1]]
    docs = documents(big_spark, rows + make_edge_case_rows())
    actual = flag_contamination(
        docs, benchmark(big_spark, items + edge_case_items), seeds
    ).collect()
    expected += [(doc_id, ()) for doc_id, _ in make_edge_case_rows()]
    assert Counter((row.doc_id, tuple(row.item_ids)) for row in actual) == Counter(
        expected
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
    assert_conflicting_columns_unchanged(actual)


def test_overlap_reports_word_offsets(spark):
    item_words = generate_text(Random(2), 20).split()
    text = " ".join(["one", "two", *item_words[:10], "other", *item_words[11:17]])
    benchmark_df = benchmark(spark, [(None, " ".join(item_words))])
    (overlap,) = find_benchmark_overlaps(
        documents(spark, [(1, text)]), benchmark_df
    ).collect()
    assert (
        overlap.doc_start,
        overlap.item_start,
        overlap.n_words,
        overlap.substitutions,
    ) == (2, 0, 17, 1)


def test_shared_boilerplate_is_not_an_overlap(spark):
    rng = Random(3)
    phrase = "which of the following best describes the"
    items = [(item_id, f"{phrase} {generate_text(rng, 20)}") for item_id in range(300)]
    rows = [
        (doc_id, f"they asked {phrase} weather of this long week")
        for doc_id in range(3000)
    ]
    rows += [(3000, f"so {items[7][1]}"), (3001, " ".join([rows[0][1]] * 2000))]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, items)
    )
    assert overlaps_df.select(
        "key.id", "item_id", "doc_start", "n_words"
    ).collect() == [(3000, 7, 1, 27)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("11111",))


def test_empty_tables_have_no_overlaps(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, [])).collect() == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows(medium_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(medium_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        jobs.benchmark_contamination(spark, medium_dir).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    for row in flagged:
        assert row.doc_id in exact_match_ids or has_overlap(
            texts[row.doc_id], items[row.item_ids[0]]
        )
