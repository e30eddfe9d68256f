"""Toxicity scores from a gap-weighted subsequence kernel and a linear support vector machine.

The kernel counts the letter triples two words share in the same order, gaps
allowed at a price, so "id-i.ot" stays close to "idiot". Words of toxic
training texts serve as Nyström landmarks: a text is described by how close its
closest word comes to each landmark, put through the inverse square root of the
landmarks' own kernel matrix, and scored by a support vector machine whose
margin is calibrated to a probability.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.tables import held, map_texts, texts

LANDMARKS = 96
# Score from which a text is taken for toxic.
TOXIC_FROM = 0.3
# Kernel value from which a further landmark is too close to one already chosen.
ALIKE = 0.85
# Kernel values below this are chance likenesses and count as none.
CLOSE = 0.3
# Labelled documents used for training at most, chosen by a hash of their id.
TRAINING_ROWS = 4000
GAP = np.float32(0.6)
WORD_LETTERS = 16
LANDMARK_LETTERS = 12
# Share of a landmark's letters that a word must have to be compared with it.
SHARED_LETTERS = 0.75
REMEMBERED_WORDS = 300_000
# Pairs of words compared together; their letter tables then stay in a processor's cache.
PAIRS_TOGETHER = 1000
# Texts described together.
TOGETHER = 500
EDGES = ".,;:!?()[]{}\"'|*#<>-_"
# A sentence or line with its end.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+")
# Letters standing alone in a row, as in a spelled-out word.
SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,15}(?!\S)")


def words_of(text: str) -> set[str]:
    """The lower-case words of ``text`` without marks at their ends; spelled-out words are also put together."""
    low = text.lower()
    found = {w.strip(EDGES) for w in low.split()}
    found.update(m.replace(" ", "") for m in SPELLED.findall(low))
    found.discard("")
    return found


def _letters(words: list[str], size: int) -> np.ndarray:
    """The code points of each word, zero after its end."""
    return np.array(words, dtype=f"<U{size}").view(np.uint32).reshape(len(words), size)


def _decay(size: int) -> np.ndarray:
    """Weights of everything strictly before each place, falling with the gap."""
    gap = np.arange(size)[:, None] - np.arange(size)[None, :] - 1
    return np.where(gap >= 0, GAP ** np.maximum(gap, 0), 0).astype(np.float32)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The weight of all letter triples that ``a[i]`` and ``b[i]`` share in order, for each i."""
    before_a, before_b = _decay(a.shape[1]), _decay(b.shape[1]).T.copy()
    out = np.zeros(len(a), np.float32)
    for at in range(0, len(a), PAIRS_TOGETHER):
        x, y = a[at: at + PAIRS_TOGETHER, :, None], b[at: at + PAIRS_TOGETHER, None, :]
        match = ((x == y) & (x != 0)).astype(np.float32)
        ending = match
        for _ in range(2):
            ending = match * np.matmul(before_a, ending @ before_b)
        out[at: at + PAIRS_TOGETHER] = ending.sum(axis=(1, 2))
    return out


def _letter_sets(letters: np.ndarray) -> np.ndarray:
    """Each word's letters as a set of 64 bits."""
    bits = np.where(letters != 0, np.uint64(1) << (letters.astype(np.uint64) & np.uint64(63)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


@dataclass
class Model:
    """Landmarks and the trained scorer; small enough to travel with every task."""

    landmarks: list[str]
    whiten: np.ndarray | None = None
    weights: np.ndarray | None = None
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self.letters = _letters(self.landmarks, LANDMARK_LETTERS) if self.landmarks else np.zeros((0, 1), np.uint32)
        self.sets = _letter_sets(self.letters)
        self.needed = np.ceil(np.bitwise_count(self.sets) * SHARED_LETTERS)
        self.own = np.sqrt(subsequence_kernel(self.letters, self.letters))
        self.near: dict[str, list[tuple[int, float]]] = {}
        self.seen: set[str] = set()

    def digest(self) -> str:
        """A name that only models with the same scores share."""
        parts = [json.dumps([self.landmarks, self.slope, self.offset]).encode()]
        parts += [b"" if a is None else np.ascontiguousarray(a).tobytes() for a in (self.whiten, self.weights)]
        return sha256(b"".join(sha256(p).digest() for p in parts)).hexdigest()

    def closeness(self, words: list[str]) -> None:
        """Remember how close each new word comes to the landmarks that share its letters."""
        half = WORD_LETTERS // 2
        plain = [(w if w.isalpha() else "".join(filter(str.isalpha, w)), w) for w in words]
        pieces = [(p[i: i + WORD_LETTERS], w) for p, w in plain for i in range(0, max(1, len(p) - half), half)]
        for at in range(0, len(pieces), 20_000):
            part = pieces[at: at + 20_000]
            letters = _letters([p for p, _ in part], WORD_LETTERS)
            shared = np.bitwise_count(_letter_sets(letters)[:, None] & self.sets[None, :])
            row, mark = np.nonzero(shared >= self.needed[None, :])
            if not len(row):
                continue
            used, place = np.unique(row, return_inverse=True)
            own = np.sqrt(subsequence_kernel(letters[used], letters[used]))[place]
            value = subsequence_kernel(letters[row], self.letters[mark]) / np.maximum(own * self.own[mark], 1e-9)
            for r, m, v in zip(row.tolist(), mark.tolist(), value.tolist()):
                if v > CLOSE:
                    self.near.setdefault(part[r][1], []).append((m, v))

    def describe(self, values: list[str]) -> np.ndarray:
        """Per text, the kernel of its closest word with each landmark."""
        if len(values) > TOGETHER:
            return np.vstack([self.describe(values[i: i + TOGETHER]) for i in range(0, len(values), TOGETHER)])
        split = [words_of(v) for v in values]
        out = np.zeros((len(values), len(self.landmarks)), np.float32)
        seen = self.seen
        new = set().union(*split) - seen
        if len(seen) + len(new) > REMEMBERED_WORDS:
            seen.clear()
            self.near.clear()
            new = set().union(*split)
        self.closeness(list(new))
        seen |= new
        for row, words in zip(out, split):
            for word in words & self.near.keys():
                for m, v in self.near[word]:
                    if v > row[m]:
                        row[m] = v
        return out

    def score(self, values: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        if self.weights is None:
            return np.full(len(values), 1 / (1 + np.exp(-self.offset)))
        made = self.describe(values) @ self.whiten
        margin = made @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def choose_landmarks(values: list[str], toxic: np.ndarray, count: int = LANDMARKS) -> list[str]:
    """The words that most set toxic texts apart, by how many texts of either kind hold them."""
    with_word = {0: Counter(), 1: Counter()}
    for value, label in zip(values, toxic.tolist()):
        with_word[int(label)].update(w[:LANDMARK_LETTERS] for w in words_of(value) if len(w) >= 3)
    n1, n0 = max(1, int(toxic.sum())), max(1, int(len(toxic) - toxic.sum()))
    gain = {
        w: (c / n1 - with_word[0][w] / n0) / np.sqrt((c + with_word[0][w] + 1) / (n1 + n0))
        for w, c in with_word[1].items() if c > 1
    }
    best = sorted((w for w in gain if gain[w] > 0), key=lambda w: (-gain[w], w))[: 20 * count]
    if not best:
        return []
    letters = _letters(best, LANDMARK_LETTERS)
    own = np.sqrt(subsequence_kernel(letters, letters))
    chosen: list[int] = []
    for i in range(len(best)):
        if len(chosen) < count and own[i] > 0:
            value = subsequence_kernel(np.repeat(letters[i: i + 1], len(chosen), axis=0), letters[chosen])
            if not (value > ALIKE * own[i] * own[chosen]).any():
                chosen.append(i)
    return [best[i] for i in chosen]


def _fit(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights (the last one is the offset) of the support vector machine; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(toxic > 0, 1.0, -1.0)
    weight = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 1e-3)
    ridge[-1] = 1e-6
    for _ in range(30):  # Newton steps of the squared hinge loss
        inside = y * (x @ w) < 1
        xi, wi = x[inside], weight[inside]
        step = np.linalg.solve(xi.T @ (xi * wi[:, None]) + np.diag(ridge), xi.T @ (wi * y[inside]))
        if np.allclose(step, w, atol=1e-8):
            break
        w = step
    return w


def train(values: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> Model:
    """Fit landmarks, support vector machine and calibration on labelled texts.

    Without texts of both kinds every text gets the share of toxic ones, and
    without any labels a low score.
    """
    share = (toxic.sum() + 0.1) / (len(toxic) + 1)
    chosen = choose_landmarks(values, toxic, landmarks) if 0 < toxic.sum() < len(toxic) else []
    model = Model(chosen, offset=float(np.log(share / (1 - share))))
    if not chosen:
        return model
    m = len(chosen)
    a, b = np.repeat(np.arange(m), m), np.tile(np.arange(m), m)
    gram = subsequence_kernel(model.letters[a], model.letters[b]).reshape(m, m) / np.outer(model.own, model.own)
    eigen, vectors = np.linalg.eigh(gram.astype(np.float64))
    model.whiten = vectors / np.sqrt(np.maximum(eigen, 0.05)) @ vectors.T
    whole = model.describe(values) @ model.whiten
    # A toxic text is toxic for its worst sentence: after a first fit on whole texts, those sentences join them.
    w = _fit(whole, toxic)
    bad = np.flatnonzero(toxic)
    sentences = [[s for s in SENTENCE.findall(values[i]) if s.strip()] or [""] for i in bad]
    made = [model.describe(own) @ model.whiten for own in sentences]
    for _ in range(2):
        worst = np.array([own[np.argmax(own @ w[:-1])] for own in made])
        w = _fit(np.vstack([whole, worst]), np.append(toxic, np.ones(len(bad), toxic.dtype)))
    margin = whole @ w[:-1] + w[-1]
    line = np.array([1.0, 0.0])
    design = np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(50):  # logistic calibration of the margin
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (toxic - p) - 1e-2 * line
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(curve, slope)
    # A fresh model, without what this one remembers of the training texts.
    return Model(chosen, model.whiten, w, float(line[0]), float(line[1]))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``max_rows`` of the documents that ``labels`` (doc_id, toxic) marks.

    Rows with a null label are left out. The rows are the ones with the smallest
    hashes of their ids, so they do not depend on how the tables lie.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    )
    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=np.int64))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text; a null text scores as the empty one. Rows are kept one to one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = model.digest()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = held(("toxicity", name), lambda: replace(shared.value))
        scores = own.score(batch.column("text").to_pylist())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_texts(texts(docs), work, f"doc_id {kind}, score double")
