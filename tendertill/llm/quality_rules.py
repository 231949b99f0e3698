"""Filter low-quality documents with two fixed rules and a decision list learned from labels.

The rules are evaluated in a single pass over the corpus in the JVM, with no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.llm.corpus import labelled_sample, row_struct, sanitized_text
from tendertill.llm.decision_list import DecisionList, learn_decision_list
from tendertill.llm.text_statistics import COUNTS, text_ratios, text_counts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_EXAMPLES = 20_000

_VERDICT_COLUMNS = (*COUNTS, "base_failed", "rule", "kept")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn a decision list from ``labels`` (``doc_id``, ``label``): 0 to reject, 1 to keep.

    The list is fitted on the text statistics of a deterministic sample of at most ``max_examples``
    labelled documents. If either class is missing, the list is empty and rejects nothing.
    """
    sample = labelled_sample(docs, labels, max_examples)
    labelled_counts = sample.select("label", text_counts(F.col("text")).alias("counts"))
    features = text_ratios(F.col("counts"))
    examples = labelled_counts.select(F.col("label") == 0, *features.values()).collect()
    return learn_decision_list(list(features), examples)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text counts, ``base_failed``, ``rule`` and ``kept`` to every row.

    ``base_failed`` is true if the text is null, has fewer than ``MIN_WORDS`` words, or has more
    than ``MAX_REPEATED_PERCENT`` percent repeated words. ``rule`` describes the first learned rule
    that rejects it, if any. ``kept`` is true if it passes both the fixed and the learned rules.
    """
    return _evaluate_rules(docs, rules, *_VERDICT_COLUMNS).select(
        "row.*", *_VERDICT_COLUMNS
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that ``apply_quality_rules`` marks as ``kept``, unchanged."""
    return _evaluate_rules(docs, rules).filter("kept").select("row.*")


def _evaluate_rules(
    docs: DataFrame, rules: DecisionList, *replaced_columns: str
) -> DataFrame:
    # The explode blocks predicate pushdown, which would recompute the counts for each condition.
    exploded_counts = F.explode(F.array(text_counts(sanitized_text()))).alias("counts")
    counts = F.col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    rule = rules.first_match(text_ratios(counts))
    return docs.select(row_struct(docs, *replaced_columns), exploded_counts).select(
        "row",
        "counts.*",
        base_failed.alias("base_failed"),
        rule.alias("rule"),
        (~base_failed & rule.isNull()).alias("kept"),
    )
