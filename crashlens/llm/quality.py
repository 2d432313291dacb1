"""Quality rules: counts that expose junk text, and an isolation forest that judges them together.

Each document gets the statistics of a few classic rules. Fixed limits reject
the plain cases; an isolation forest judges the rest: random splits cut a junk
document off from the others after few steps. Labelled documents say how short a
path has to be before a document is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from crashlens.llm.words import SPACED, free_name, mix, span_hashes, split_words, text_bytes, whole_windows, window_hashes, with_text_column, word_hashes, written

REPEAT_WINDOW = 5
#: Plain words or lines added to each text's shares, so that a few odd ones do not make a short text extreme.
SMOOTH = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the forest sees: shares of the words, lines or characters, most as square roots, which spread small ones apart.
#: Repeated runs of words have a fixed limit and are left to it; a word said twice in a row is a stutter.
SHARES = ("symbol_share", "dup_line_share", "word_length", "upper_share", "mark_share", "stop_share", "stutter_share")
STATISTICS = StructType([*(StructField(c, LongType()) for c in COUNTS), *(StructField(c, DoubleType()) for c in SHARES)])

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?#*$%&|<>=+~^_{}[]\\/@"))
_STOPS = np.isin(np.arange(256), list(b".,;:"))
_UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))


def _later_copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `keys` that repeat a value, all but one for each value; and all places whose value occurs twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later = order[1:][same]
    return later, np.union1d(later, order[:-1][same])


def rule_statistics(texts: pa.Array) -> pa.Array:
    """The rule statistics of each text (STATISTICS); a null text counts as empty and has zeros."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, SPACED)
    documents = len(texts)
    n_words = words.counts

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(found), offsets))

    word_bytes = np.concatenate(([0], np.cumsum(words.end - words.start)))
    word_chars = np.diff(word_bytes[words.first]) - count((data & 0xC0) == 0x80)

    breaks = np.flatnonzero(data == ord("\n"))
    begin = np.sort(np.concatenate((breaks + 1, offsets[:-1])))
    end = np.sort(np.concatenate((breaks, offsets[1:])))
    of = np.repeat(np.arange(documents), np.diff(np.searchsorted(breaks, offsets)) + 1)
    told = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    of, lines = of[told], span_hashes(data, begin[told], end[told])
    later, _ = _later_copies(mix(lines) + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    n_dup_lines = np.bincount(of[later], minlength=documents)
    n_lines = np.bincount(of, minlength=documents)

    hashes, document = word_hashes(words), words.document
    stutters = np.flatnonzero((hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1]))
    n_stutters = np.bincount(document[stutters], minlength=documents)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(whole_windows(words, REPEAT_WINDOW))
    _, repeated = _later_copies(windows[inside] + document[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    covered = np.zeros(len(words.start), bool)
    for ahead in range(REPEAT_WINDOW):
        covered[inside[repeated] + ahead] = True
    n_repeat_words = np.bincount(document[covered], minlength=documents)

    n_symbols = count(_SYMBOLS[data])
    whole, chars = n_words + SMOOTH, word_chars + 5 * SMOOTH
    values = (
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        np.sqrt(n_symbols / whole), n_dup_lines / (n_lines + SMOOTH), chars / whole,
        np.sqrt(count(_UPPER[data]) / chars), np.sqrt(count(_MARKS[data]) / whole), np.sqrt(count(_STOPS[data]) / whole), np.sqrt(n_stutters / whole),
    )
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64) if i < len(COUNTS) else v.astype(np.float64)) for i, v in enumerate(values)], list(STATISTICS.names))


class Forest(NamedTuple):
    """Isolation trees as heaps: node n has the children 2n and 2n + 1; below a leaf every node repeats its path length."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    usual: float
    threshold: float = float("inf")

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: the shorter its mean path over all trees, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.ones(len(rows), np.int64)
            while 2 * node[:1].sum() < len(path):
                node = 2 * node + (rows[every, feature[node]] >= split[node])
                if not len(node):
                    break
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


def _expected_path(rows: int) -> float:
    """Mean path length of an unsuccessful search among so many rows, with which isolation trees end their leaves."""
    return 0.0 if rows < 2 else 2.0 * (np.log(rows - 1) + np.euler_gamma) - 2.0 * (rows - 1) / rows if rows > 2 else 1.0


def grow_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int, tree_rows: int, seed: int = 7) -> Forest:
    """An isolation forest over the rows; each tree gets `tree_rows` of them at most.

    Splits are drawn over the whole box from `low` to `high`, not only over the
    range of the rows, so values that no row has end in empty leaves near the root.
    """
    rng = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
    feature, split, path = (np.zeros((trees, 2 << depth), kind) for kind in (np.int64, np.float64, np.float64))

    def grow(tree: int, node: int, level: int, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        wide = np.flatnonzero(high > low)
        if level == depth or len(own) < 2 or not len(wide):
            first, last = node, node
            while first < path.shape[1]:
                path[tree, first : last + 1] = level + _expected_path(len(own))
                first, last = 2 * first, 2 * last + 1
            return
        feature[tree, node] = f = rng.choice(wide)
        split[tree, node] = s = rng.uniform(low[f], high[f])
        right, edge = own[:, f] >= s, np.arange(len(low)) == f
        grow(tree, 2 * node, level + 1, own[~right], low, np.where(edge, s, high))
        grow(tree, 2 * node + 1, level + 1, own[right], np.where(edge, s, low), high)

    for tree in range(trees):
        grow(tree, 1, 0, rows[rng.choice(len(rows), tree_rows, replace=False)], low, high)
    return Forest(feature, split, path, max(_expected_path(tree_rows), 1.0))


def _features(statistics: pa.Array) -> np.ndarray:
    return np.column_stack([statistics.field(c).to_numpy(zero_copy_only=False) for c in SHARES])


def base_failed(statistics: str) -> F.Column:
    """The fixed limits: under 10 words, or over a fifth of the words in repeated windows."""
    n = F.col(f"{statistics}.n_words")
    return (n < 10) | (100 * F.col(f"{statistics}.n_repeat_words") > 20 * n)


def fit_quality_forest(docs: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 256, good_lost: float = 0.002, bins: int = 2000) -> Forest:
    """Grow the forest and set its threshold.

    The trees grow on `trees * tree_rows` labelled documents at most, those of
    the smallest hashed ids; only good documents (`quality` 1) are taken, so that
    all kinds of junk are strange to them. The threshold comes from the scores of
    all labelled documents: the lowest that rejects at most the share `good_lost`
    of the good ones. Documents that fail the fixed limits take no part. Without
    good or without bad labelled documents nothing is rejected.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = written(with_text_column(docs.select("doc_id", "text"), "rules", STATISTICS, rule_statistics).where(~base_failed("rules")).select("doc_id", "rules").join(known, "doc_id").select("doc_id", "quality", "rules.*"))
    box = rows.agg(*(f(c) for f in (F.min, F.max) for c in SHARES)).first()
    good = rows.where("quality = 1")
    # Each partition sends a little over its share of the sample, not a whole sample.
    share = 1.5 * trees * tree_rows / max(good.count(), 1)
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = good.where(order < int(min(share, 1.0) * (1 << 30))).orderBy(order, *SHARES).limit(trees * tree_rows).select(*SHARES).toPandas().to_numpy(np.float64)
    if not len(sample):
        return Forest(np.zeros((1, 4), np.int64), np.zeros((1, 4)), np.ones((1, 4)), 1.0)
    forest = grow_forest(sample, np.array(box[: len(SHARES)]), np.array(box[len(SHARES) :]), trees, tree_rows)
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def score(batches):
        for batch in batches:
            found = shared.value.scores(np.column_stack([batch.column(c).to_numpy() for c in SHARES]))
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int64()), pa.array((found * bins).astype(np.int64))], ["quality", "bin"])

    counted = rows.mapInArrow(score, "quality long, bin long").groupBy("quality", "bin").count().collect()
    counts = np.zeros((2, bins + 2), np.int64)
    for quality, at, n in counted:
        counts[int(quality > 0), at] += n
    if not counts[0].sum():
        return forest
    lost = np.cumsum(counts[1][::-1])[::-1]
    return forest._replace(threshold=float(np.argmax(lost <= good_lost * counts[1].sum())) / bins)


def judge_quality(docs: DataFrame, forest: Forest, into: str = "rules") -> DataFrame:
    """Every row with a struct `into`: its statistics, `anomaly` (0 to 1), `base_failed` and `kept`.

    Null and empty texts have no words and fail. Equal texts get equal verdicts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    kind = StructType([*STATISTICS.fields, StructField("anomaly", DoubleType())])

    def judge(texts: pa.Array) -> pa.Array:
        found = rule_statistics(texts)
        return pa.StructArray.from_arrays([*found.flatten(), pa.array(shared.value.scores(_features(found)))], kind.names)

    judged = with_text_column(docs, into, kind, judge)
    failed = base_failed(into)
    return judged.withColumn(into, F.col(into).withField("base_failed", failed).withField("kept", ~failed & (F.col(f"{into}.anomaly") < F.lit(forest.threshold))))


def drop_junk(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that pass the quality rules, with the columns of docs."""
    verdict = free_name(docs, "rules")
    return judge_quality(docs, fit_quality_forest(docs, labels), verdict).where(F.col(f"{verdict}.kept")).select(*docs.columns)
