"""Find documents that contain test items, with a few edits or none.

An item of ``n`` characters may differ in up to ``e`` single-character edits. Split into ``e + 1`` pieces, it
must keep one piece unchanged. One pass over each text finds all exact pieces of all items (Aho-Corasick);
around each hit the item is then matched with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.tables import row_key
from tickerpulse.sources.tables import read_table

#: Characters for each allowed edit, which is also the least length of a piece.
PER_EDIT = 20
#: Characters of items that are searched for in one pass over the documents.
BLOCK = 2_000_000


def normal(text: str | None) -> str:
    """Lower case, with each run of white space as one space; null is an empty text."""
    return " ".join((text or "").lower().split())


def pieces(item: str, per_edit: int = PER_EDIT) -> list[tuple[int, str]]:
    """``e + 1`` pieces of an item that may have ``e`` edits, with their places."""
    n = max(1, len(item) // per_edit)
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def splits_word(text: str, at: int) -> bool:
    """Whether a cut at ``at`` has a letter or digit on both sides."""
    return 0 < at < len(text) and text[at - 1:at + 1].isalnum()


def least_distance(pattern: str, text: str) -> int:
    """The fewest edits that turn ``pattern`` into some substring of ``text`` (Myers, 1999)."""
    n = len(pattern)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance, least = full, 0, n, n
    for c in text:
        match = places.get(c, 0)
        zero = ((match & up) + up ^ up) | match | down
        right, left = down | ~(zero | up) & full, up & zero
        distance += bool(right & top) - bool(left & top)
        least = min(least, distance)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
    return least


def _search(items: list[tuple[int, str]], per_edit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for at, piece in pieces(item, per_edit):
                known.setdefault(piece, []).append((number, at))
        automaton = ahocorasick.Automaton()
        for piece, owners in known.items():
            automaton.add_word(piece, (len(piece), owners))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = normal(text)
                found: dict[int, int] = {}
                tried = set()
                for last, (size, owners) in automaton.iter(text):
                    for number, at in owners:
                        item = items[number][1]
                        edits = len(pieces(item, per_edit)) - 1
                        start = last + 1 - size - at
                        if found.get(number) == 0 or (number, start) in tried:
                            continue
                        tried.add((number, start))
                        if not edits and (splits_word(text, start) or splits_word(text, start + len(item))):
                            continue
                        near = text[max(0, start - edits):start + len(item) + edits]
                        distance = 0 if item in near else least_distance(item, near) if edits else 1
                        if distance <= edits:
                            found[number] = min(distance, found.get(number, distance))
                rows += [(doc_id, items[number][0], distance) for number, distance in found.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "edits"])
    return run


def find_items(docs: DataFrame, items: DataFrame, per_edit: int = PER_EDIT) -> DataFrame:
    """Which documents (``doc_id``, ``text``) contain which test items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and ``edits``, the fewest found, for each pair with fewer than one edit for
    every ``per_edit`` characters; texts are compared in lower case with white space run together. Items too short for
    an edit don't count inside a longer word. Items that
    are null or blank are in no document, and neither are items in null texts. Other columns are ignored.
    Items are taken in blocks of ``BLOCK`` characters, each with its own pass over the documents.
    """
    found, block, size = [], [], 0
    rows = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    for row in rows.toLocalIterator():
        text = normal(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK:
            found.append(block)
            block, size = [], 0
    found.append(block)
    texts = docs.select("doc_id", "text").where("text is not null")
    result = None
    for block in found:
        if block or result is None:
            part = (texts if block else texts.limit(0)).mapInArrow(
                _search(block or [(0, " ")], per_edit), "doc_id long, item_id long, edits long")
            result = part if result is None else result.unionByName(part)
    return result


def remove_contaminated(docs: DataFrame, items: DataFrame, per_edit: int = PER_EDIT) -> DataFrame:
    """``docs`` without the documents that contain a test item, told apart by ``doc_id`` and ``text``."""
    key = "item_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, row_key("doc_id", "text"))
    found = find_items(keyed.select(F.col(key).alias("doc_id"), "text"), items, per_edit)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains benchmark items, which ones, and with how many edits."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
