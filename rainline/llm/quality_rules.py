"""Rule-based quality filtering with a ledger of failure bits.

Every rule is evaluated once; its failure is a bit and its measurements stay
beside it. Policies, which are versioned sets of rules, are then applied to the
stored bits, so changing a policy needs no second look at any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.llm.words import WORD, bind, words

#: Words in a window; a text repeats itself where it holds a window twice.
WINDOW = 5


def _repeat_words(word_list: Column) -> Column:
    """Words covered by windows found at least twice in the text, the first included.

    Windows are compared by 64-bit hash. Texts without a repeated window, which
    are most, stop after counting distinct hashes; in the others the sorted
    (hash, start) pairs put equal windows next to each other.
    """
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def starts(pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(pairs, i)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(pairs, lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"]))

    def covered(s: Column) -> Column:
        steps = F.zip_with(s, F.slice(s, F.lit(2), F.size(s)),
                           lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def count(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            bind(bind(pairs, starts), covered))

    return F.when(F.size(word_list) > WINDOW, bind(windows, count)).otherwise(F.lit(0))


def measurements(text: Column) -> Column:
    """One struct of all counts the rules need; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")
    of_words = bind(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n"), _repeat_words(w).cast("bigint").alias("repeated")))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), left(r"[\x20\x09-\x0D]+").alias("word_chars"),
                    left(r"[^#*$%&|<>]+").alias("n_symbols"), left(r"[^!]+").alias("n_shouts"))


#: The measurements kept in the ledger, by column.
MEASURED = {"n_words": "words.n", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_dup_lines": "lines.dup",
            "n_repeat_words": "words.repeated", "n_lines": "lines.n", "n_shouts": "n_shouts"}

#: A rule's place is its bit, so rules are only ever added at the end. Each condition says when a text fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_shouts > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}

#: Versioned policies: a text is rejected if it fails any rule of the policy.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "1": ("few_words", "repeated_windows", "symbols", "shouting"),
    "2": tuple(RULES),
}
CURRENT_POLICY = "2"


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every measurement and ``failed_rules``, a bit for each failed rule.

    Texts are read whole, in one pass without a shuffle. NULL and empty texts
    have no words and fail ``few_words``. Input columns of the added names are
    replaced; repeated rows are judged alike; no rows give no rows.
    """
    measured = docs.select(F.struct("*").alias("doc"), measurements(F.col(text)).alias("m"))
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in (*MEASURED, "failed_rules")]
    ledger = measured.select(*kept, *[F.col(f"m.{path}").alias(name) for name, path in MEASURED.items()])
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return ledger.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and rule: texts that fail it, and texts it alone rejects.

    ``only_this`` is what the policy would gain by dropping the rule. The
    ledger is first counted by failure bits, which leaves at most one row for
    each combination of rules, and all policies are read off those bits.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(policy_mask(p)).cast("bigint").alias("mask"), F.lit(r).alias("rule"),
                               F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit"))
                      for p, names in POLICIES.items() for r in names])
    failed = F.col("failed_rules").bitwiseAND(F.col("mask"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (counts.select("failed_rules", "n", F.inline(rules))
            .groupBy("policy", "rule")
            .agg(count(failed.bitwiseAND(F.col("bit")) != 0).alias("failed"), count(failed == F.col("bit")).alias("only_this"),
                 count(failed != 0).alias("rejected_by_policy")))
