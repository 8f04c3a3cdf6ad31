"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The characters of a block of words are laid out in two padded matrices, from the start and from the end of each word.
Comparing the matrices of two blocks gives the common prefix and suffix of every pair in one go. Two words are a single
edit apart if both together reach the length of the longer word less one.

Blocks are compared only where such pairs can be. If the longer word has N characters, the edit lies in its first,
middle or last third, and the words agree in the other two. So each word stands once for every N and third, under what
it has in the other thirds, and words are compared with those that stand there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.tables import ascii_lower, whole_keys, written

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times more frequent than a variant its form is.
RATIO = 5
#: Words on each side of a tile, and characters in a block; blocks of very long words have fewer words.
BLOCK = 64
LETTERS = 8_192
#: Words under one key that are compared in one task; more are dealt into parts, and each two parts meet.
PART = 4_096


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters up to ``\\u00FF`` in ``text``, with A-Z lower-cased."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of rows ``n``, for words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of each word as rows, from its start and from its end, padded with at least one 0."""
    sizes = np.array([len(w) for w in words])
    inside = np.arange(sizes.max() + 1) < sizes[:, None]
    out = []
    for texts in (words, [w[::-1] for w in words]):
        codes = np.zeros(inside.shape, dtype=np.uint32)
        codes[inside] = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        out.append(codes)
    return out[0], out[1]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters each row of ``a`` and each row of ``b`` have in common from the start on."""
    width = min(a.shape[1], b.shape[1])
    return (a[:, None, :width] != b[None, :, :width]).argmax(axis=2)


def single_edits(words: list[str], place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of words that are one edit apart, with the length of their common start; ``words`` is sorted by ``place``.

    Each pair of rows with one place and different words comes once, the smaller row number first.
    """
    length = np.array([len(w) for w in words])
    size = max(1, min(BLOCK, LETTERS // int(length.max())))
    cuts = range(0, len(words), size)
    blocks = [_matrices(words[s:s + size]) for s in cuts]
    ends = np.searchsorted(place, place, side="right")
    found = []
    for i, s in enumerate(cuts):
        longest = length[s:s + size, None]
        for j in range(i, (int(ends[min(s + size, len(words)) - 1]) - 1) // size + 1):
            head = _common(blocks[i][0], blocks[j][0])
            tail = _common(blocks[i][1], blocks[j][1])
            a, b = np.nonzero(head + tail >= np.maximum(longest, length[cuts[j]:cuts[j] + size]) - 1)
            found.append((a + s, b + cuts[j], head[a, b]))
    a, b, head = (np.concatenate(column) for column in zip(*found))
    near = (a < b) & (place[a] == place[b]) & (abs(length[a] - length[b]) <= 1)
    return a[near], b[near], head[near]


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many near words each word meets here, and the most frequent of them."""
    for f in whole_keys(frames, "place", 20_000):
        words, n, part = f["word"].tolist(), f["n"].to_numpy(), f["part"].to_numpy()
        a, b, head = single_edits(words, f["place"].to_numpy())
        longer, length = f["longer"].to_numpy()[a], f["word"].str.len().to_numpy()
        third = 0 + (head >= (longer + 1) // 3) + (head >= (2 * longer + 1) // 3)
        here = ((np.maximum(length[a], length[b]) == longer) & (f["third"].to_numpy()[a] == third)
                & (~f["across"].to_numpy()[a] | (part[a] != part[b])))
        one, other = np.concatenate((a[here], b[here])), np.concatenate((b[here], a[here]))
        near = pd.DataFrame({"word": f["word"].to_numpy()[one], "form": f["word"].to_numpy()[other], "form_n": n[other]})
        near = near.sort_values(["form_n", "form"], ascending=[False, True]).groupby("word", sort=False)
        yield near.agg(n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first")).reset_index()


def near_words(words: DataFrame) -> DataFrame:
    """``n_near``, ``form`` and ``form_n`` of each ``word`` that has near words, from different words with counts ``n``."""
    places = []
    for more in (0, 1):
        size, none = F.col("length") + more, F.lit("")
        middle, last = (F.floor(x / 3).cast("int") for x in (size + 1, 2 * size + 1))
        for third, front, back in ((0, none, F.right("word", size - middle)),
                                   (1, F.left("word", middle), F.right("word", size - last)), (2, F.left("word", last), none)):
            places.append(F.struct(size.alias("longer"), F.lit(third).alias("third"), front.alias("front"), back.alias("back")))
    placed = (words.select("word", "n", F.char_length("word").alias("length"))
              .select("word", "n", F.inline(F.array(*places)))
              .select("word", "n", "longer", "third", F.xxhash64("longer", "third", "front", "back").alias("key")))
    parts = F.ceil(F.col("size") / PART).cast("int")
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key", parts.alias("parts"))
    dealt = (placed.join(sizes, "key").withColumn("part", F.expr("pmod(xxhash64(word), parts)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("word", "n", "longer", "third", "part", F.expr("part != other").alias("across"),
                     F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("place")))
    found = (dealt.repartition("place").sortWithinPartitions("place")
             .mapInPandas(_compare, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The form that each word is a variant of, from different words ``word`` with their counts ``n``.

    Two words are near if one inserted, deleted or replaced character makes them equal. A word's ``form`` is its most
    frequent near word (the first in character order, if several are) if that is ``ratio`` times as frequent as the word
    or more, else null. Returns ``word``, ``form``, ``root`` (where following the forms ends; the word itself if it has
    none), ``n``, ``n_near`` (its near words) and ``form_n`` (how frequent the form is). Null words are left out, and
    other columns are ignored.
    """
    words = words.select("word", "n").where("word is not null")
    near = words.join(near_words(words), "word", "left")
    variant = F.col("form_n") >= ratio * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form")).alias("form"),
                               F.when(variant, F.col("form_n")).alias("form_n")), "near-words")
    # Each turn doubles how many forms ahead a root is. Counts grow along the way, so it is short.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(ahead, "root", "left"), "spelling-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
