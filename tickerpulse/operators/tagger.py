"""Parts of speech of words in their sentence, and lemmas and stop words that depend on them.

A hidden Markov model is counted from sentences that were tagged before: which tag follows which, and how often each
word, or else each ending and way of writing, has each tag. The most likely tags of a new sentence are found with the
Viterbi algorithm, for all sentences of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.operators.dims import row_bound, small_side, word_list

#: Words, split before ``n't`` and ``'s``, and runs of other signs; a dollar sign stands alone.
TOKEN = (r"n['’]t(?!\p{L})|['’](?:s|re|ve|ll|d|m)(?!\p{L})|\p{L}+?(?=n['’]t(?!\p{L}))|[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*"
         r"|\$|[^\p{L}\p{N}\s$]+")
#: Words and endings that a model holds at most, the most frequent ones; the tags of others follow from how they are written.
MOST = 100_000
#: How many sightings an estimate from less specific counts is worth.
PRIOR = 1.0
#: Words with these tags carry meaning, even if the same letters are also a stop word.
CONTENT = ("NOUN", "PROPN", "VERB", "ADJ", "NUM")


def ending(token: Column) -> Column:
    """How a token is written, with its last three letters."""
    kind = (F.when(token.rlike(r"^\p{Lu}{2,}$"), "caps").when(token.rlike(r"^\p{Lu}"), "capital").when(token.rlike(r"\p{N}"), "digits")
            .when(token.rlike(r"^\p{L}"), "word").otherwise("sign"))
    return F.concat_ws(":", kind, F.when(kind.isin("capital", "word"), F.lower(F.right(token, F.lit(3)))))


@dataclass(frozen=True)
class TagModel:
    """Log chances: ``first`` of each tag at the start, ``follow`` of a tag (column) after another (row), and what a word
    or an ending says for each tag."""

    tags: list[str]
    first: np.ndarray
    follow: np.ndarray
    words: dict[str, np.ndarray]
    endings: dict[str, np.ndarray]


def learn_tags(tagged: DataFrame, most: int = MOST) -> TagModel:
    """Count a model from tagged sentences: ``post_id``, ``position``, ``token`` and ``pos``. Repeated rows count once."""
    rows = tagged.dropDuplicates(["post_id", "position"]).select(
        "post_id", "position", F.lower("token").alias("word"), ending(F.col("token")).alias("ending"), "pos")
    before = rows.select("post_id", (F.col("position") + 1).alias("position"), F.col("pos").alias("was"))
    steps = (rows.join(before, ["post_id", "position"], "left").groupBy("was", "pos").agg(F.count(F.lit(1)).alias("n")).toPandas())
    total = steps.groupby("pos")["n"].sum().sort_index()
    tags, share = total.index.tolist(), ((total + 1) / (total + 1).sum()).to_numpy()

    def seen(column: str) -> dict[str, np.ndarray]:
        counts = rows.groupBy(column).pivot("pos", tags).count().fillna(0)
        frequent = counts.orderBy(F.desc(sum((F.col(f"`{t}`") for t in tags), F.lit(0))), column).limit(most).toPandas()
        return dict(zip(frequent[column], frequent[tags].to_numpy(dtype=float)))

    def mixed(counts: np.ndarray, general: np.ndarray) -> np.ndarray:
        return (counts + PRIOR * general) / (counts.sum(axis=-1, keepdims=True) + PRIOR)

    table = steps.pivot(index="was", columns="pos", values="n").reindex(columns=tags).fillna(0)
    endings = {e: mixed(n, share) for e, n in seen("ending").items()}
    words = {w: mixed(n, share) for w, n in seen("word").items()}
    follow = mixed(table.reindex(tags).fillna(0).to_numpy(), share)
    start = mixed(table[table.index.isna()].to_numpy().sum(axis=0), share)
    return TagModel(tags, np.log(start), np.log(follow), {w: np.log(p / share) for w, p in words.items()},
                    {e: np.log(p / share) for e, p in endings.items()})


def best_tags(model: TagModel, sentences: list[tuple[list[str], list[str]]]) -> list[list[str]]:
    """The most likely tags of each sentence, given as its lower-cased words and their endings."""
    sizes = np.array([len(words) for words, _ in sentences], dtype=int)
    longest, n = int(sizes.max(initial=0)), len(model.tags)
    says = np.zeros((len(sentences), longest, n))
    for i, pair in enumerate(sentences):
        for j, (word, end) in enumerate(zip(*pair)):
            found = model.words.get(word)
            says[i, j] = model.endings.get(end, 0.0) if found is None else found
    score, back = model.first + says[:, 0] if longest else np.zeros((len(sentences), n)), np.zeros((len(sentences), longest, n), dtype=int)
    for j in range(1, longest):
        paths = score[:, :, None] + model.follow
        back[:, j] = paths.argmax(axis=1)
        # Sentences that have ended keep their score.
        score = np.where((sizes > j)[:, None], paths.max(axis=1) + says[:, j], score)
    place, out = score.argmax(axis=1), [[""] * size for size in sizes]
    for j in range(longest - 1, -1, -1):
        for i in np.flatnonzero(sizes > j):
            out[i][j] = model.tags[place[i]]
            place[i] = back[i, j, place[i]]
    return out


def tag_sentences(sentences: DataFrame, model: TagModel, tokens: str = "tokens") -> DataFrame:
    """Add ``tags``, one for each of a sentence's ``tokens``; a null list stays null."""
    schema = sentences.select("*", F.lit(None).cast("array<string>").alias("tags")).schema
    prepared = sentences.withColumns({"tag_words": F.transform(tokens, F.lower), "tag_endings": F.transform(tokens, ending)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                part = frame.iloc[at:at + 1_000]
                some = part["tag_words"].notna()
                pairs = [(list(w), list(e)) for w, e in zip(part["tag_words"][some], part["tag_endings"][some])]
                tags = pd.Series(best_tags(model, pairs), index=part.index[some], dtype=object).reindex(part.index)
                yield part.drop(columns=["tag_words", "tag_endings"]).assign(tags=tags.where(tags.notna(), None))

    return prepared.mapInPandas(run, schema)


def contextual_terms(titles: DataFrame, model: TagModel, lemmas: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Each token of a title with its part of speech and the term it stands for in this sentence.

    From ``id`` and ``title``: ``id, position, token, pos, term``. The term is the lemma listed for the word as that part
    of speech, else the word in lower case. It is null for signs and numbers, and for stop words, unless the word carries
    meaning here (``can`` as a noun).
    """
    split = titles.select("id", tx.extract_all(F.col("title"), TOKEN).alias("tokens"))
    tagged = tag_sentences(split, model).select("id", F.posexplode(F.arrays_zip("tokens", "tags")).alias("at", "t"))
    words = tagged.select("id", (F.col("at") + 1).alias("position"), F.col("t.tokens").alias("token"), F.col("t.tags").alias("pos"),
                          F.lower("t.tokens").alias("word"))
    base = (lemmas.where("lemma != '-PRON-'").groupBy(F.lower("token").alias("word"), "pos").agg(F.min("lemma").alias("lemma")))
    stop = word_list(word_lists, "stop").withColumn("stops", F.lit(True))
    found = (words.join(small_side(base, row_bound(lemmas)), ["word", "pos"], "left")
             .join(small_side(stop, row_bound(word_lists)), "word", "left"))
    kept = F.col("token").rlike(tx.ALPHA_ONLY) & (F.col("stops").isNull() | F.col("pos").isin(*CONTENT))
    return found.select("id", "position", "token", "pos", F.when(kept, F.coalesce("lemma", "word")).alias("term"))
