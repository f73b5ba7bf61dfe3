"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit of
``failed_rules`` and the measurements it used are stored beside it. A policy
is a named set of rules, so a new policy version, or the question what one
rule costs, needs only bit operations over the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.llm.text import let, shift_left, shift_right, split_words

PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A rule's bit is its position in ``RULES``; append rules, never reorder them."""

    name: str
    failed: Callable[[], Column]


def _share_above(part: str, whole: str, percent: int) -> Column:
    return F.col(part) * 100 > F.col(whole) * percent


RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_phrases", lambda: _share_above("n_repeat_words", "n_words", 50)),
    Rule("symbols", lambda: _share_above("n_symbols", "n_words", 25)),
    Rule("capitals", lambda: _share_above("n_capitals", "word_chars", 30)),
    Rule("repeated_lines", lambda: _share_above("n_dup_lines", "n_lines", 50)),
    Rule("long_words", lambda: F.col("word_chars") > F.col("n_words") * 25),
)

# Policy versions: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "2025-1": ("few_words", "repeated_phrases", "symbols", "capitals", "repeated_lines",
               "long_words"),
}
CURRENT_POLICY = "2025-1"


def policy_mask(version: str) -> int:
    """The policy's rules as a bitmask."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _phrases(words: Column, bits: Column) -> Column:
    """Every three-word phrase as one long, sorted: its hash above, its position below."""
    return F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (PHRASE_WORDS - 1), F.lit(0))),
        lambda x, i: shift_left(F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long"))))


def _covered_words(phrases: Column, bits: Column) -> Column:
    """Words inside phrases that occur twice or more: equal hashes are neighbours."""
    def starts(pairs: Column) -> Column:
        position = lambda x: x.bitwiseAND(shift_left(F.lit(1).cast("long"), bits) - 1)
        return F.sort_array(F.array_distinct(F.transform(F.flatten(pairs), position)))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda s, i: F.least(
            F.coalesce(F.get(at, i + 1) - s, F.lit(PHRASE_WORDS)), F.lit(PHRASE_WORDS))),
            F.lit(0).cast("long"), lambda a, x: a + x)

    pairs = F.array_compact(F.transform(phrases, lambda x, i: F.when(
        shift_right(x.bitwiseXOR(F.get(phrases, i + 1)), bits) == 0,
        F.array(x, F.get(phrases, i + 1)))))
    return let(starts(pairs), covered)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules use; null text measures as empty.

    Added columns: n_words, word_chars, n_symbols, n_lines and n_dup_lines
    (lines with a word; those equal to an earlier one), n_repeat_words,
    n_capitals. Same-named columns of the input are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.withColumns({"_words": split_words(F.col(text)), "_lines": lines})
    parts = parts.withColumn("_bits", F.length(F.bin(F.size("_words"))))
    parts = parts.withColumn("_phrases", _phrases(F.col("_words"), F.col("_bits")))
    return parts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(body, F.lit(r"[A-Z]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _covered_words(F.col("_phrases"), F.col("_bits")),
    }).drop("_words", "_lines", "_bits", "_phrases")


def rule_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their measurements and ``failed_rules``, one bit per failed rule.

    Rows are never dropped here: an empty or null text fails ``few_words``,
    repeated rows get equal entries, and an empty table gives an empty ledger.
    """
    bits = [F.when(rule.failed(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES)]
    return measure(documents, text).withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(version: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    One aggregation over the bits: ``rejected_alone`` is how many documents
    would come back if the rule left the policy.
    """
    names = [r.name for r in RULES]
    broken = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)))
    rules = POLICIES[version]
    sums = []
    for rule in rules:
        bit = 1 << names.index(rule)
        sums += [F.count_if(broken.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_failed"),
                 F.count_if(broken == bit).alias(f"{rule}_alone")]
    return ledger.agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"),
                 F.col(f"{r}_alone").alias("rejected_alone")) for r in rules])))
