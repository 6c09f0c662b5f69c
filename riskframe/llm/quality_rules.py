"""Rejecting low-quality documents by a short-circuit cascade of rules.

Rules differ in how long they take and in how much they reject. Both are
measured on a sample; then every document meets the rules in the order of
rejections per second, and the first rule that rejects it ends its check. The
order decides only how long the work takes, never which documents stay.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import unit_hash, words

#: Documents on which costs and rejections are measured.
SAMPLE_DOCUMENTS = 400
SYMBOLS = re.compile(r"[#*$%&|<>]")
LETTER = re.compile(r"[^\W\d_]")


class TextView:
    """One text with the measures that rules share, each made when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, " \t\n\r\x0b\x0c"))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [x for x in self.text.split("\n") if x.strip(" \t\r\x0b\x0c")]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three words that occur twice or more, first occurrences included."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        total, covered = 0, 0
        for i, x in enumerate(windows):
            if counts[x] > 1:
                total += i + 3 - max(covered, i)
                covered = i + 3
        return total


#: Names and tests; a test is true if the rule rejects the text.
BASE_RULES: dict[str, Callable[[TextView], bool]] = {
    "few words": lambda t: t.n_words < 50,
    "repeated phrases": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
}
MORE_RULES: dict[str, Callable[[TextView], bool]] = {
    "symbols for words": lambda t: t.n_symbols > 0.1 * t.n_words,
    "word length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "repeated lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "words without letters": lambda t: sum(1 for w in t.text.split() if not LETTER.search(w)) > 0.4 * t.n_words,
    "list items": lambda t: sum(x.lstrip()[:1] in "-*•" for x in t.lines) > 0.9 * max(1, len(t.lines)),
    "unfinished lines": lambda t: sum(x.rstrip().endswith(("...", "…")) for x in t.lines) > 0.5 * max(1, len(t.lines)),
}
RULES = BASE_RULES | MORE_RULES


def rule_order(docs: DataFrame, rules: dict[str, Callable[[TextView], bool]] = RULES,
               sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by rejections per second, measured on an even sample of about ``sample_documents`` texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                for name, rejects in rules.items():
                    began = time.perf_counter()
                    rejected[name] += bool(rejects(TextView(text)))
                    seconds[name] += time.perf_counter() - began
        yield pd.DataFrame([(n, seconds[n], rejected[n]) for n in rules], columns=["rule", "seconds", "rejected"])

    share = min(1.0, sample_documents / max(1, docs.count()))
    texts = docs.where(unit_hash(F.col("doc_id"), 7) < share).select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInPandas(measure, "rule string, seconds double, rejected long").groupBy("rule") \
        .agg(F.sum("seconds"), F.sum("rejected")).collect()
    gain = {name: (rejected + 0.5) / max(seconds, 1e-9) for name, seconds, rejected in rows}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def cascade(docs: DataFrame, rules: dict[str, Callable[[TextView], bool]] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text counts as empty, and so has too few words. Repeated rows are
    judged alike. An empty table stays empty.
    """
    order = [rules[name] for name in rule_order(docs, rules)]

    @F.pandas_udf("boolean")
    def passes(text: pd.Series) -> pd.Series:
        return pd.Series([not any(rejects(view) for rejects in order) for view in map(TextView, text)], dtype="bool")

    return docs.where(passes(F.col("text").cast("string")))


def report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts behind the base rules, and whether it is kept.

    The counts are made for every document; the other rules run as a cascade
    over the documents that pass the base rules.
    """
    order = [MORE_RULES[name] for name in rule_order(docs, MORE_RULES)]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean")
    def judge(text: pd.Series) -> pd.DataFrame:
        rows = []
        for view in map(TextView, text):
            failed = any(rejects(view) for rejects in BASE_RULES.values())
            kept = not failed and not any(rejects(view) for rejects in order)
            rows.append((*(getattr(view, c) for c in counts), failed, kept))
        return pd.DataFrame(rows, columns=[*counts, "base_failed", "kept"])

    return docs.select("doc_id", judge(F.col("text").cast("string")).alias("r")).select("doc_id", "r.*")
