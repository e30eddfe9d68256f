"""Line labelling with a linear-chain conditional random field: how much of a document is content?

Every line gets a handful of yes-or-no features. The field scores labels by
those features and by the label of the line before, and Viterbi decoding finds
the best labels of the whole document. A document stays when enough of its
words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.tables import map_texts, texts

# Labelled documents used for training at most, chosen by a hash of their id.
TRAINING_ROWS = 3000
# Lines per training sequence; longer documents give several.
CHUNK_LINES = 32
CONTENT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
NOTICE = ("license", "copyright", "rights reserved", "cookie", "subscribe", "click here")
WINDOW = 5
FEATURES = 10


@dataclass
class Field:
    """Weights of the content label per feature, and of each label after each."""

    weights: np.ndarray
    follow: np.ndarray


def line_features(text: str) -> tuple[list[list[int]], list[int]]:
    """Which features each line with a word has, and its number of words."""
    found, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        low = line.lower()
        flags = (
            True, n < 4, n >= 12, words[-1][-1] in ".!?", line.isupper() and n > 1,
            sum(map(line.count, SYMBOLS)) * 20 > len(line), line in seen, 2 * len(set(words)) < n,
            any(s in low for s in NOTICE), line.count("!") > 3,
        )
        seen.add(line)
        found.append([i for i, flag in enumerate(flags) if flag])
        sizes.append(n)
    return found, sizes


def content_words(text: str, field: Field) -> tuple[int, int]:
    """Words in lines that Viterbi decoding labels content, and in all lines."""
    lines, sizes = line_features(text)
    if not lines:
        return 0, 0
    weights = field.weights.tolist()
    (stay0, to1), (to0, stay1) = field.follow.tolist()
    zero, one, back = 0.0, 0.0, []
    for i, found in enumerate(lines):
        emit = sum([weights[f] for f in found])
        if i:
            from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
            zero, one = (one + to0 if from1[0] else zero + stay0), (one + stay1 if from1[1] else zero + to1)
            back.append(from1)
        one += emit
    label, content = one >= zero, 0
    for i in range(len(lines) - 1, -1, -1):
        content += sizes[i] * label
        if i:
            label = back[i - 1][label]
    return content, sum(sizes)


def train_field(values: list[str], content: np.ndarray, rounds: int = 200) -> Field:
    """Fit by gradient ascent on the likelihood of line labels, which lines take from their document.

    Without documents of both kinds every line counts as content.
    """
    field = Field(np.zeros(FEATURES), np.zeros((2, 2)))
    if not 0 < content.sum() < len(content):
        return field
    chunks, labels = [], []
    for value, label in zip(values, content.tolist()):
        lines, _ = line_features(value)
        for at in range(0, len(lines), CHUNK_LINES):
            chunks.append(lines[at: at + CHUNK_LINES])
            labels.append(int(label))
    y = np.array(labels)
    x = np.zeros((len(chunks), CHUNK_LINES, FEATURES))
    real = np.zeros((len(chunks), CHUNK_LINES), bool)
    for i, lines in enumerate(chunks):
        real[i, : len(lines)] = True
        for t, found in enumerate(lines):
            x[i, t, found] = 1
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    theta = np.zeros(FEATURES + 4)
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    steps = real.sum(axis=1)
    for step in range(1, rounds + 1):
        follow = theta[FEATURES:].reshape(2, 2)
        emit = np.stack([np.zeros(real.shape), x @ theta[:FEATURES]], axis=2)
        ahead = np.empty_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, CHUNK_LINES):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, axis=1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        behind = np.zeros_like(emit)
        pairs = np.zeros((2, 2))
        for t in range(CHUNK_LINES - 1, 0, -1):
            after = follow + (emit[:, t] + behind[:, t])[:, None, :]
            both = np.exp(ahead[:, t - 1, :, None] + after - total[:, None, None])
            pairs += (both * (share * real[:, t])[:, None, None]).sum(axis=0)
            behind[:, t - 1] = np.where(real[:, t, None], np.logaddexp.reduce(after, axis=2), 0)
        is_content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        slope = np.empty_like(theta)
        slope[:FEATURES] = np.einsum("st,stf->f", share[:, None] * (real * y[:, None] - is_content), x)
        seen = np.diag([(share * (steps - 1) * (y == label)).sum() for label in (0, 1)])
        slope[FEATURES:] = (seen - pairs).ravel()
        slope -= 0.02 * theta
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        theta += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Field(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Field:
    """Fit on at most ``max_rows`` of the documents that ``labels`` (doc_id, quality) marks, smallest id hashes first."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )
    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["quality"]))
    return train_field([r["text"] for r in rows], np.array([r["quality"] for r in rows], dtype=np.int64))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    base = len(number)
    if base**WINDOW < 2**63:
        windows = codes[: len(codes) - WINDOW + 1].copy()
        for i in range(1, WINDOW):
            windows = windows * base + codes[i: len(codes) - WINDOW + 1 + i]
    else:  # number pairs, then pairs of pairs, so that the codes stay exact
        pair = np.unique(codes[:-1] * base + codes[1:], return_inverse=True)[1]
        four = np.unique(pair[:-2] * len(codes) + pair[2:], return_inverse=True)[1]
        windows = four[:-1] * base + codes[WINDOW - 1:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    if not equal.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text."""
    words = text.encode().split()
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if line in seen and line.strip(SPACES):
            repeated += 1
        seen.add(line)
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated, repeated_words(words)
    )


def judge_documents(docs: DataFrame, field: Field, content_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per document: its measures, ``content_share``, ``base_failed`` and ``kept``.

    A document fails outright with under ten words or with more than a fifth of
    its words in repeated windows; others stay when at least ``content_share``
    of their words are in content lines. Null and empty texts have no words and
    fail. Rows are judged one by one, repeated ones alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column("text").to_pylist()
        counts = np.array([measure(v) for v in values], dtype=np.int64).reshape(len(values), 5)
        shares = np.array([c / n if n else 0.0 for c, n in (content_words(v, field) for v in values)])
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(counts[:, i].copy()) for i in range(5)], pa.array(failed),
             pa.array(~failed & (shares >= content_share)), pa.array(shares, pa.float64())],
            ["doc_id", *names, "base_failed", "kept", "content_share"],
        )

    columns = ", ".join(f"{n} long" for n in names)
    return map_texts(
        texts(docs), work, f"doc_id {kind}, {columns}, base_failed boolean, kept boolean, content_share double"
    )
