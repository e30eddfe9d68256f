"""Spelling variants: words one edit apart, found with bidirectional FM-indexes over the vocabulary.

Of two words that differ by one edit, one half of either is untouched. A search
therefore matches one half exactly and extends across the other, allowing an
error there; a second search exchanges the halves. Matches are intervals of
suffix ranks in an index over the words between delimiters, and an interval can
grow to the left as well as to the right.

Words that share a half are searched together, so the vocabulary is dealt out by
halves, and every task indexes a bounded part of it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

# Words of one index, about; a half that more of them share has several indexes.
INDEX_WORDS = 40_000
# Places of the transformed text between two stored rows of symbol counts.
RANK_STEP = 16
# Words searched for together.
SEARCHES = 4096
# Code points of the shortest word that is compared, and how often it must occur.
LEAST_LETTERS, LEAST_COUNT = 6, 5
# A word's form occurs this many times as often as the word, at least.
FORM_RATIO = 5

END, DELIMITER = 0, 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the suffixes of ``text`` in ascending order, found by doubling the length that is compared."""
    rank, size = text.astype(np.int64), 1
    while True:
        after = np.concatenate([rank[size:] + 1, np.zeros(min(size, len(text)), np.int64)])
        key = rank * (rank.max() + 2) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        size *= 2


class SymbolCounts:
    """How many symbols below a given one stand before a place of the transformed ``text``."""

    def __init__(self, text: np.ndarray, order: np.ndarray, symbols: int):
        last = text[order - 1]
        self.last = np.concatenate([last, np.zeros(RANK_STEP - len(last) % RANK_STEP, last.dtype)])
        blocks = len(self.last) // RANK_STEP
        cells = np.arange(len(self.last)) // RANK_STEP * symbols + self.last
        counts = np.bincount(cells, minlength=blocks * symbols).reshape(blocks, symbols)
        self.rows = np.zeros((blocks + 1, symbols + 1), np.int32)
        self.rows[1:, 1:] = counts.cumsum(axis=0).cumsum(axis=1)

    def below(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        block, rest = np.divmod(at, RANK_STEP)
        near = self.last.reshape(-1, RANK_STEP)[block]
        return self.rows[block, symbol] + ((near < symbol[:, None]) & (np.arange(RANK_STEP) < rest[:, None])).sum(axis=1)

    def between(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(i, symbol) of all symbols in the blocks that hold the places low[i] to low[i] + size[i]."""
        counts = self.rows[(low + size - 1) // RANK_STEP + 1] - self.rows[low // RANK_STEP]
        return np.nonzero(np.diff(counts, axis=1))


class WordIndex:
    """Bidirectional FM-index over distinct words, each between delimiters.

    A match is a row (low, mirrored, size): the first rank of the suffixes that
    start with it, the same for the reversed match in the reversed text, and the
    number of suffixes, which is one for both.
    """

    def __init__(self, words: list[str], letters: np.ndarray):
        self.letters = letters
        body = self.codes("\n".join(["", *words, ""]))
        text, mirrored = np.append(body, END), np.append(body[::-1], END)
        symbols = len(letters) + 2
        self.start = np.cumsum(np.bincount(text + 1, minlength=symbols + 1))[:symbols]
        order = suffix_order(text)
        self.to_left = SymbolCounts(text, order, symbols)
        self.to_right = SymbolCounts(mirrored, suffix_order(mirrored), symbols)
        self.word_at = (np.cumsum(text == DELIMITER) - 1)[order]  # by rank: the word behind a delimiter

    def codes(self, text: str) -> np.ndarray:
        """Symbols of ``text``; a line feed stands for a delimiter."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return np.where(points == 10, DELIMITER, np.searchsorted(self.letters, points) + 2).astype(np.uint16)

    def extend(self, found: np.ndarray, symbol: np.ndarray, left: bool) -> np.ndarray:
        """Every match with its ``symbol`` added at the left or right side; of size 0 where that does not occur."""
        counts, near, far = (self.to_left, 0, 1) if left else (self.to_right, 1, 0)
        low, high = found[:, near], found[:, near] + found[:, 2]
        smaller_low, smaller_high = counts.below(low, symbol), counts.below(high, symbol)
        own_low = counts.below(low, symbol + 1) - smaller_low
        own_high = counts.below(high, symbol + 1) - smaller_high
        grown = np.empty_like(found)
        grown[:, near] = self.start[symbol] + own_low
        grown[:, far] = found[:, far] + smaller_high - smaller_low
        grown[:, 2] = own_high - own_low
        return grown

    def extensions(self, found: np.ndarray, left: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(i, symbol, match): match i with every letter that occurs at that side of it."""
        who, symbol = (self.to_left if left else self.to_right).between(found[:, 0 if left else 1], found[:, 2])
        who, symbol = who[symbol > DELIMITER], symbol[symbol > DELIMITER]
        grown = self.extend(found[who], symbol, left)
        there = grown[:, 2] > 0
        return who[there], symbol[there], grown[there]

    def one_edit_away(self, words: list[str], held: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """(i, j): word j of the index is words[i] with one edit outside its first (or else its second) half.

        ``words`` are of one length; ``held`` tells which of them the index
        holds. A held word's match without an error includes the word itself,
        and is given up when nothing else is left in it.
        """
        length, middle = len(words[0]), len(words[0]) // 2 + 1
        codes = np.pad(self.codes("".join(words)).reshape(-1, length), ((0, 0), (1, 1)), constant_values=DELIMITER)
        # Both parts are read away from the middle, up to and with the delimiter.
        parts = codes[:, middle - 1::-1].astype(np.int64), codes[:, middle:].astype(np.int64)
        exact, other = parts if first else parts[::-1]
        who = np.arange(len(words))
        right = np.tile(np.array([0, 0, len(self.word_at)]), (len(words), 1))  # without an error so far
        for column in exact.T:
            right = self.extend(right, column[who], left=first)
            alive = right[:, 2] > held[who]
            who, right = who[alive], right[alive]
        wrong_who, wrong = who[:0], right[:0]  # with one error
        for i, column in enumerate(other.T):
            at, letter, grown = self.extensions(right, left=not first)
            inserted = np.concatenate([wrong, grown])
            inserted_who = np.concatenate([wrong_who, who[at]])
            wrong, wrong_who = self.extend(inserted, column[inserted_who], left=not first), inserted_who
            if i < other.shape[1] - 1:  # the delimiter at the end cannot be replaced or left out
                replaced = letter != column[who[at]]
                wrong = np.concatenate([wrong, grown[replaced], right])
                wrong_who = np.concatenate([wrong_who, who[at][replaced], who])
            wrong, wrong_who = wrong[wrong[:, 2] > 0], wrong_who[wrong[:, 2] > 0]
            right = self.extend(right, column[who], left=not first)
            alive = right[:, 2] > held[who]
            who, right = who[alive], right[alive]
        # The same word can be reached by edits at several places of a run of equal letters.
        return tuple(np.unique(np.stack([wrong_who, self.word_at[wrong[:, 0]]]), axis=1))


def _search(rows: pa.Table) -> pa.Table:
    """Near words of one block: every word with ``asks`` against an index of those with ``held``."""
    first = rows.column("first")[0].as_py()
    table = rows.select(["word", "n", "asks", "held"]).group_by("word").aggregate([("n", "max"), ("asks", "max"), ("held", "max")])
    words = table.column("word").to_pylist()
    counts, asks, held = (table.column(f"{c}_max").to_numpy() for c in ("n", "asks", "held"))
    kept = np.flatnonzero(held)
    letters = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
    index = WordIndex([words[i] for i in kept], letters)
    by_length: dict[int, list[int]] = {}
    for i in np.flatnonzero(asks):
        by_length.setdefault(len(words[i]), []).append(i)
    out: tuple[list, list, list] = ([], [], [])
    for length, members in by_length.items():
        for at in range(0, len(members), SEARCHES):
            some = members[at:at + SEARCHES]
            for i, j in zip(*index.one_edit_away([words[i] for i in some], held[some].astype(int), first)):
                word, near = words[some[i]], words[kept[j]]
                # Where the edit can be seen in either half, the first search has it.
                if first or not near.startswith(word[:length // 2]):
                    out[0].append(word)
                    out[1].append(near)
                    out[2].append(counts[kept[j]])
    return pa.table({"word": pa.array(out[0], pa.string()), "near": pa.array(out[1], pa.string()), "near_n": pa.array(out[2], pa.int64())})


def _halves(length: Column, word: Column) -> Column:
    """Every half of ``word`` that a word one edit away may share, and whether the word itself is searched by it."""
    def kept(first: bool, sizes: list[Column], own: Column) -> Column:
        cut = (lambda s: F.substring(word, F.lit(1), s)) if first else (lambda s: F.right(word, s))
        return F.transform(
            F.array_distinct(F.array(*[F.floor(s / 2).cast("int") for s in sizes])),
            lambda s: F.struct(F.lit(first).alias("first"), cut(s).alias("half"), (s == F.floor(own / 2)).alias("asks")),
        )

    return F.concat(kept(True, [length - 1, length, length + 1], length), kept(False, [length, length + 1, length + 2], length + 1))


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that one inserted, deleted or replaced code point separates, both ways.

    ``words`` has one row per word, of two code points at least and without
    line feeds. A half shared by more than ``index_words`` words is split: its
    words are dealt out to several indexes, and each is searched for in all.
    """
    shared = words.select("word", "n", F.explode(_halves(F.length("word"), F.col("word"))).alias("h")).select("word", "n", "h.*")
    crowded = shared.groupBy("first", "half").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > index_words)
    parts = crowded.select("first", "half", F.ceil(F.col("size") / index_words).cast("int").alias("parts"))
    blocks = max(1, math.ceil(2 * words.count() / index_words))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = shared.join(checked_broadcast(stored(parts, "crowded-halves")), ["first", "half"], "left").withColumn(
        "part",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))),
    )
    alone = F.col("parts").isNotNull()
    return dealt.select(
        "first", "part", "word", "n", "asks", (~alone | (F.col("part") == own)).alias("held"),
        F.when(alone, F.col("half")).otherwise(F.pmod(F.xxhash64("half"), F.lit(blocks)).cast("string")).alias("block"),
    ).groupBy("first", "part", "block").applyInArrow(_search, "word string, near string, near_n long")


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word): every run of ``least`` Latin letters or more in the whole texts, with A to Z in lower case.

    A null or empty text has none; repeated rows count again; other columns are left out.
    """
    run = F.explode(F.regexp_extract_all(docs["text"], F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0)))
    plain = F.octet_length("word") == F.length("word")  # for these, lower() touches A to Z alone
    lowered = F.when(plain, F.lower("word")).otherwise(F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return docs.select(docs["doc_id"], run.alias("word")).select("doc_id", lowered.alias("word"))


def count_words(runs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of ``runs`` that occur ``least`` times or more."""
    counted = runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least)


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (the first in code-point order of equals) if it occurs five times as
    often as the word at least, else null, and ``form_n`` its count. ``root`` is
    where a chain of forms ends. An empty table gives no rows.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    foremost = F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(foremost).alias("best"))
    frequent = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "spellings",
    )
    # Every step up multiplies the count, so chains are short, and each round halves what is left of them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        up = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
