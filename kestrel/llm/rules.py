"""Quality rules: document statistics, and a decision list learned from labelled ones.

Fixed base rules reject texts that are too short or mostly repeat themselves. Beyond them, a list of
conjunctions of thresholds is learned by sequential covering: grow the conjunction that best
separates bad documents from good ones, prune it on rows it hasn't seen, keep it if it is precise,
remove what it covers and go on. The list becomes one ordered ``CASE`` expression, which people can
read and Spark evaluates without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import TextSlice, text_slices, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits", "n_lines"]
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
SYMBOLS, MARKS = b"#*$%&|<>", b"!?"
#: Labelled rows that the list is learned from, at most; the ones whose ids have the smallest hashes.
TRAINING_ROWS = 20_000


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CONTINUES = np.array([0x80 <= b < 0xC0 for b in range(256)])
_SYMBOL, _MARK = _among(SYMBOLS), _among(MARKS)
_CAPITAL, _DIGIT = _among(bytes(range(65, 91))), _among(b"0123456789")


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flags of words that lie in a window of WINDOW words found twice or more in their text."""
    found, at = windows(hashes, bounds, WINDOW)
    text = np.searchsorted(bounds, at, "right").astype(np.uint64)
    found = found ^ (text * np.uint64(0xD6E8FEB86659FD93))  # equal windows of other texts differ
    ordered = np.sort(found)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, found), len(twice) - 1)
        at = at[twice[place] == found]
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(part: TextSlice, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word and equal an earlier line; all lines that hold a word."""
    starts, ends, bounds = part.spans(part.data == 10)
    sums = np.concatenate(([0], np.cumsum(is_word)))
    filled = sums[ends] > sums[starts]
    text = np.repeat(np.arange(len(part)), np.diff(bounds))[filled]
    lines = np.bincount(text, minlength=len(part))
    hashes = part.hashes(starts[filled], ends[filled]) ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(hashes, return_index=True)
    return lines - np.bincount(text[first], minlength=len(part)), lines


def slice_statistics(part: TextSlice) -> dict[str, np.ndarray]:
    starts, ends, bounds = part.words()
    is_word = np.zeros(len(part.data) + 1, np.int8)
    is_word[starts] += 1
    np.subtract.at(is_word, ends, 1)
    is_word = np.cumsum(is_word[:-1], dtype=np.int8).astype(bool)
    repeats, lines = repeated_lines(part, is_word)
    return {
        "n_words": np.diff(bounds),
        "word_chars": part.total(is_word & ~_CONTINUES[part.data]),
        "n_symbols": part.total(_SYMBOL[part.data]),
        "n_dup_lines": repeats,
        "n_repeat_words": part.total(repeated_words(part.hashes(starts, ends), bounds), bounds),
        "n_capitals": part.total(_CAPITAL[part.data]),
        "n_marks": part.total(_MARK[part.data]),
        "n_digits": part.total(_DIGIT[part.data]),
        "n_lines": lines,
    }


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the COUNTS of each whole text; NULL and blank texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [slice_statistics(part) for part in text_slices(batch.column(1))]
            if parts:
                yield pa.record_batch([batch.column(0), *[pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS]], [key, *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


#: What the learned conditions compare, as SQL over COUNTS.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]
#: Of the bad rows that a condition covers, this share may fall out when its threshold moves away from good rows.
MARGIN = 0.02


def with_margin(condition: Condition, values: np.ndarray, bad: np.ndarray) -> Condition:
    """Move the threshold midway between the nearest good row outside and nearly all bad rows inside.

    Labelled good rows rarely show every harmless value, like the one ampersand of a company's name.
    """
    sign = 1 if condition.above else -1
    inside = sign * values > sign * condition.threshold
    outside, covered = sign * values[~bad & ~inside], sign * values[bad & inside]
    if not len(outside) or not len(covered):
        return condition
    middle = (outside.max() + np.quantile(covered, MARGIN)) / 2
    return Condition(condition.feature, condition.above, float(sign * max(middle, sign * condition.threshold)))


def covers(rule: Rule, x: dict[str, np.ndarray], rows: int) -> np.ndarray:
    found = np.ones(rows, bool)
    for condition in rule:
        found &= condition.holds(x)
    return found


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, share: float = MARGIN, seed: int = 3) -> list[Rule]:
    """An ordered list of conjunctions that pick out ``bad`` rows.

    Two thirds of the rows that are left grow each rule by the condition with the highest
    information gain. The other third prunes it: trailing conditions go while that doesn't lower
    ``(p - n) / (p + n)``. A rule stays if at least ``precision`` of the rows it covers are bad and they
    are at least ``share`` of all bad rows (and five); the first one that doesn't ends the list.
    """
    least = max(5, share * bad.sum())
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    while (bad & left).sum() >= least:
        rule, rows = (), left & grows
        while (rows & ~bad).any() and len(rule) < len(x):
            p, n = (rows & bad).sum(), (rows & ~bad).sum()
            if not p:
                break
            best = (0.0, None)
            for name, values in x.items():
                for t in np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, 33))):
                    for above in (True, False):
                        condition = Condition(name, above, float(t))
                        held = condition.holds(x) & rows
                        p1, n1 = (held & bad).sum(), (held & ~bad).sum()
                        if p1:
                            gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                            best = max(best, (gain, condition), key=lambda b: b[0])
            if best[1] is None:
                break
            chosen = with_margin(best[1], x[best[1].feature][rows], bad[rows])
            rule = (*rule, chosen)
            rows = rows & chosen.holds(x)

        def worth(rule: Rule) -> float:
            held = covers(rule, x, len(bad)) & left & ~grows
            return ((held & bad).sum() - (held & ~bad).sum()) / max(1, held.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held = covers(rule, x, len(bad)) & left
        if not rule or (held & bad).sum() < max(least, precision * held.sum()):
            break
        rules.append(rule)
        left &= ~held
    return rules


def decision_sql(rules: list[Rule]) -> str:
    """The list as one expression: false for the first rule that covers a row, true if none does."""
    lines = [f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules]
    return f"CASE {' '.join(lines)} ELSE true END" if lines else "true"


def learn_decision_list(counted: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id") -> str:
    """Learn from ``labels`` (``key``, ``quality`` 0 or 1) and the statistics of their documents.

    The driver sees the statistics of at most ``rows`` documents, never texts. Labels that are NULL,
    contradict each other or lack a document don't count; without labels everything is kept. Rows
    that the base rules reject teach nothing.
    """
    once = labels.where("quality IS NOT NULL").groupBy(key).agg(F.min("quality").alias("_quality"), F.max("quality").alias("_most")).where("_quality = _most")
    known = counted.where(~base_failed()).join(once, key)
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    table = known.orderBy(F.xxhash64(key), key).limit(rows).select("_quality", *features).toPandas()
    if table.empty:
        return decision_sql([])
    return decision_sql(learn_rules({f: table[f].to_numpy() for f in FEATURES}, table["_quality"].to_numpy() == 0))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the COUNTS, ``base_failed`` and ``kept`` of every document."""
    counted = statistics(docs, key, text).checkpoint()
    learned = F.expr(learn_decision_list(counted, labels, key=key))
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & learned)
