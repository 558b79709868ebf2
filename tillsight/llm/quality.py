"""An interpretable quality classifier built from a few weighted rules over text statistics.

Each decision path in a random forest of shallow trees gives a candidate rule: a conjunction of
thresholds on statistics. L1-regularized (lasso) logistic regression selects the most useful rules,
which are compiled into one column expression. Scoring therefore takes a single pass over the texts,
with no shuffle and no model to broadcast.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillsight.functions import alias_expressions
from tillsight.functions.literals import literal
from tillsight.llm.documents import unnest_rows, clean_text, nest_rows
from tillsight.operators.skew import broadcast_if_small
from tillsight.sources.scratch import cached, checkpoint, workspace

# SQL for each statistic, over ``text``, its ``words`` and ``lines``, and their counts (minimum 1).
STATISTICS = {
    "log_words": "log1p(size(words))",
    "word_length": "n_chars / n_words",
    "words_per_line": "n_words / n_lines",
    "distinct_word_share": "n_distinct / n_words",
    "vocabulary_growth": "log1p(n_distinct) / log1p(n_words)",
    "distinct_line_share": "size(array_distinct(lines)) / n_lines",
    "capital_share": r"regexp_count(text, r'\p{Lu}') / n_chars",
    "digit_share": "regexp_count(text, '[0-9]') / n_chars",
    "symbols_per_word": r"regexp_count(text, r'[^\p{L}\p{N}\p{M}\s.,]') / n_words",
    "stops_per_word": "(octet_length(text) - octet_length(replace(text, '.'))) / n_words",
    "commas_per_word": "(octet_length(text) - octet_length(replace(text, ','))) / n_words",
}

# Fixed partitioning makes the random forest's sampling reproducible on any cluster.
_NUM_FIT_PARTITIONS = 4
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold condition on one statistic."""

    statistic: str
    comparison: str
    limit: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSearchConfig:
    """Hyperparameters for rule fitting. Training uses at most ``max_examples`` labelled rows."""

    trees: int = 24
    depth: int = 3
    penalty: float = 0.002
    max_examples: int = 100_000
    seed: int = 7


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality, using ``compute_text_statistics`` columns."""
        terms = [
            f"if({rule_sql(rule)}, {literal(w)}, 0D)"
            for rule, w in self.weights.items()
        ]
        return expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )


def rule_sql(rule: Rule) -> str:
    """Render a rule as a SQL predicate."""
    return " AND ".join(
        f"{name} {comparison} {literal(threshold)}"
        for name, comparison, threshold in rule
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` from the text alone, keeping the input columns in a ``row`` struct."""
    parts = alias_expressions(
        words=r"regexp_extract_all(text, r'\S+', 0)", lines=r"split(text, '\n')"
    )
    counts = alias_expressions(
        n_chars="greatest(length(text), 1)",
        n_words="greatest(size(words), 1)",
        n_distinct="size(array_distinct(words))",
        n_lines="greatest(size(lines), 1)",
    )
    texts = (
        nest_rows(docs, clean_text().alias("text"))
        .select("*", *parts)
        .select("*", *counts)
    )
    # Explode a one-element array so a downstream filter does not recompute statistics per rule.
    return texts.select("row", inline(array(struct(*alias_expressions(**STATISTICS)))))


def fit_rules(
    docs: DataFrame, labels: DataFrame, config: RuleSearchConfig = RuleSearchConfig()
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, quality).

    Other label values and null ids are ignored, and conflicting labels resolve to the lower value.
    Unless both classes are present, the model has no rules and every score is the smoothed fraction
    of positive examples, or 0.5 if there are no examples.
    """
    valid_labels = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("double").alias("label"))
    with workspace(docs.sparkSession) as store:
        valid_labels = store(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        examples = _build_training_examples(docs, _sample_labels(valid_labels, config))
        with cached(examples):
            n_total, n_positive = examples.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
            rules = (
                _generate_candidate_rules(examples, config)
                if 0 < n_positive < n_total
                else []
            )
            if not rules:
                return RuleEnsemble(
                    log((n_positive + 1) / (n_total - n_positive + 1)), {}
                )
            return _fit_rule_weights(rules, examples, config)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: RuleSearchConfig = RuleSearchConfig()
) -> DataFrame:
    """Add a quality ``score`` between 0 and 1 to ``docs``, using rules fitted on ``labels``.

    Null text is scored as an empty string. Rows that share an id count as one training example.
    Rows with a null id are scored but excluded from training.
    """
    return unnest_rows(
        compute_text_statistics(docs), score=fit_rules(docs, labels, config).score()
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    config: RuleSearchConfig = RuleSearchConfig(),
) -> DataFrame:
    """Return the unmodified rows whose ``score_quality`` score is at least ``threshold``."""
    meets_threshold = fit_rules(docs, labels, config).score() >= threshold
    return unnest_rows(compute_text_statistics(docs).filter(meets_threshold))


def _sample_labels(labels: DataFrame, config: RuleSearchConfig) -> DataFrame:
    """Deterministically sample at most ``max_examples`` labels by hashing doc_id."""
    uniform_hash = pmod(xxhash64("doc_id", lit(config.seed)), lit(1 << 52)) / (1 << 52)
    sample, fraction = labels, 1.0
    while (sample_size := sample.count()) > config.max_examples:
        fraction *= 0.99 * config.max_examples / sample_size
        sample = labels.filter(uniform_hash < fraction)
    return sample


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the label and statistics for each labelled id, using one text if it has several."""
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
    examples = compute_text_statistics(labelled).groupBy("row.doc_id", "row.label")
    examples = examples.agg(F.min(struct(*STATISTICS)).alias("statistics"))
    examples = examples.select("doc_id", "label", "statistics.*")
    return examples.repartition(_NUM_FIT_PARTITIONS, "doc_id").sortWithinPartitions(
        "doc_id"
    )


def _generate_candidate_rules(
    examples: DataFrame, config: RuleSearchConfig
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=config.trees,
        maxDepth=config.depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=config.seed,
    ).fit(
        examples.select(
            array_to_vector(_build_feature_array(STATISTICS)).alias("features"), "label"
        )
    )
    return sorted(set(_parse_decision_paths(forest.toDebugString)))


def _parse_decision_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the decision path to every node of a forest, parsed from MLlib's ``toDebugString``."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            list(STATISTICS)[int(feature)], comparison, float(threshold)
        )
        yield tuple(sorted(path.values()))


def _fit_rule_weights(
    rules: list[Rule], examples: DataFrame, config: RuleSearchConfig
) -> RuleEnsemble:
    """Fit rule weights with lasso logistic regression and drop rules with zero weight.

    The solver makes many passes, so examples with the same label and matching rules are first
    aggregated into one weighted row.
    """
    grouped = examples.groupBy(
        _build_feature_array(map(rule_sql, rules)), "label"
    ).count()
    grouped = grouped.repartition(1).sortWithinPartitions("features", "label")
    lasso = LogisticRegression(
        regParam=config.penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
    ).fit(checkpoint(grouped.withColumn("features", array_to_vector(col("features")))))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _build_feature_array(expressions: Iterable[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({value})' for value in expressions)}) AS features"
    )
