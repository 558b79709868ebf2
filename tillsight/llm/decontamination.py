"""Detect benchmark items in training documents, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions.
The masks are chosen so that at least one seed stays intact wherever the allowed substitutions fall
in a window. Joining both sides on the seed therefore has no false negatives, and the windows around
each hit are then verified word by word.

The benchmark is broadcast in blocks of bounded size, so seeds are joined and verified in the task
that reads the document. Only overlaps are shuffled, so frequent seeds on either side do not cause
shuffle skew. Everything runs as native column expressions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from tillsight.functions import alias_expressions
from tillsight.functions.literals import array_literal
from tillsight.llm.documents import join_results, document_key, unnest_rows, clean_text
from tillsight.operators.ranking import with_running_sums
from tillsight.sources.scratch import materialize, workspace

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is a ``window`` of aligned words with at most ``substitutions`` mismatches.

    The corpus is scanned once per benchmark block. A block exceeds ``block_words`` by at most one
    item and uses a few hundred megabytes on each executor. Block size does not affect the results.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("111101", "100100111", "110010001001")
    block_words: int = 3_000_000

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                "These masks would miss some overlaps; add a mask or allow less"
            )

    def tolerance(self, length: int) -> int:
        """Return the most substitutions in ``length`` words that always leave a seed intact.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(length), count):
                if not any(seed.isdisjoint(substituted) for seed in placements):
                    return count - 1
        return self.substitutions


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all alignments of a benchmark item (item_id, text) and a document with an overlap.

    Words are lowercased runs of letters and digits. An item shorter than the window must appear in
    full, with at most the substitutions that ``seeds.tolerance`` allows for its length. Null items
    and items shorter than every mask never match. Items with the same words are deduplicated,
    keeping the smallest id.

    Output columns: the document ``key``, item_id, doc_start and item_start (zero-based word
    offsets), n_words (from the start of the first matching window to the end of the last), and
    substitutions (in the best-matching window).
    """
    doc_seeds = _explode_seeds(docs.select(document_key(), _hash_words()), seeds)
    with workspace(docs.sparkSession) as store:
        items = store(_assign_item_blocks(benchmark, seeds.block_words))
        last_block = items.agg(F.max("block")).first()[0] or 0
        blocks = (
            items.filter(col("block") == block_id) for block_id in range(last_block + 1)
        )
        overlaps = (
            materialize(_verify_hits(_find_seed_hits(doc_seeds, block, seeds), seeds))
            for block in blocks
        )
        return reduce(DataFrame.union, overlaps)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Annotate each row of ``docs`` with a summary of its ``find_benchmark_overlaps`` matches.

    Adds ``contaminated``, the sorted ``item_ids`` and ``longest_overlap`` in words. Null and empty
    texts are never flagged. Duplicate rows and rows with a null id are checked like any other.
    """
    aggregations = alias_expressions(
        item_ids="array_sort(collect_set(item_id))", longest_overlap="max(n_words)"
    )
    overlap_summary = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(*aggregations)
    )
    return unnest_rows(
        join_results(docs, overlap_summary, entries="1 + size(item_ids)"),
        contaminated=col("longest_overlap").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        longest_overlap=coalesce("longest_overlap", lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    overlap_counts = (
        find_benchmark_overlaps(docs, benchmark, seeds).groupBy("key").count()
    )
    return unnest_rows(join_results(docs, overlap_counts).filter("count IS NULL"))


def _hash_words() -> Column:
    """Tokenize the text into ``words``, an array of 64-bit word hashes."""
    words = regexp_extract_all(lower(clean_text()), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _assign_item_blocks(benchmark: DataFrame, block_words: int) -> DataFrame:
    """Deduplicate items and assign each a ``block`` by the cumulative word count before it."""
    items = benchmark.groupBy(_hash_words()).agg(F.min("item_id").alias("item_id"))
    items = items.select(
        "*", *alias_expressions(item="xxhash64(words)", size="size(words)")
    )
    running_totals = with_running_sums(items, ["item"], ["size"], within=[])
    block = alias_expressions(block=f"(running_size - size) DIV {block_words}")
    return running_totals.select("item", "item_id", "words", *block)


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode rows into one ``seed`` per mask and ``position`` in ``words`` where the mask fits."""
    hash_exprs = []
    for mask_index, mask in enumerate(seeds.masks):
        seed_words = ", ".join(
            f"get(words, position + {offset})" for offset in _get_mask_offsets(mask)
        )
        in_bounds = f"position + {len(mask)} <= size(words)"
        hash_exprs.append(
            f"if({in_bounds}, xxhash64({mask_index}, {seed_words}), NULL)"
        )
    positions = df.selectExpr("*", "explode(sequence(0, size(words))) AS position")
    stack_expr = f"stack({len(hash_exprs)}, {', '.join(hash_exprs)}) AS seed"
    return positions.selectExpr("*", stack_expr).filter("seed IS NOT NULL")


def _find_seed_hits(
    doc_seeds: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Broadcast join documents to a block of items on ``seed``, keeping the words of both."""
    item_seeds = _explode_seeds(items, seeds).selectExpr(
        "seed", "item", "position AS item_position"
    )
    items = items.selectExpr("item", "item_id", "words AS item_words")
    return doc_seeds.join(broadcast(item_seeds), "seed").join(broadcast(items), "item")


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Check every window around each hit and aggregate the matching windows by alignment.

    The comparisons are unrolled because a higher-order function would break whole-stage codegen
    between seed generation and this step, making every hit copy all the words of its document.
    """
    max_lookback = seeds.window - min(map(len, seeds.masks))
    windows = hits.selectExpr(
        "*", f"explode(sequence(0, {max_lookback})) AS back"
    ).select(
        "*",
        *alias_expressions(
            start="position - back",
            in_item="item_position - back",
            width=f"least({seeds.window}, size(item_words))",
        ),
    )
    margins = "start, in_item, size(words) - start - width, size(item_words) - in_item - width"
    mismatch_count_expr = " + ".join(
        f"if(get(words, start + {offset}) != get(item_words, in_item + {offset}), 1, 0)"
        for offset in range(seeds.window)
    )
    tolerances = array_literal(
        seeds.tolerance(length) for length in range(seeds.window + 1)
    )
    windows = windows.filter(f"least({margins}) >= 0")
    # Explode a one-element array so codegen emits the sum only once. Two copies would exceed the
    # JVM's size limit for compiling a method.
    windows = windows.selectExpr(
        "*", f"explode(array({mismatch_count_expr})) AS differences"
    )
    matches = windows.filter(col("differences") <= tolerances[col("width")])
    aggregations = alias_expressions(
        doc_start="min(start)",
        item_start="min(in_item)",
        n_words="max(start + width) - min(start)",
        substitutions="min(differences)",
    )
    alignments = matches.groupBy(
        "key", "item", "item_id", *alias_expressions(shift="start - in_item")
    )
    return alignments.agg(*aggregations).drop("item", "shift")
