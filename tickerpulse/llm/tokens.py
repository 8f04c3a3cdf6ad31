"""Token ids of texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Different words whose ids one Python worker remembers.
REMEMBERED = 1_000_000

#: Byte-level vocabularies write bytes without a visible Latin-1 sign as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file; ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` if no path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Words(dict):
    """The ids of words, each with one space before it; a new word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.units: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        body = word[:-1] if word[-1] in ",." else word
        if body.isalpha():
            ids = self._merge((" " + body).encode().decode("latin-1").translate(BYTE_SIGNS))
            if body is not word:
                ids += self._merge(word[-1])
        else:
            ids = b"".join([self._merge(unit) for unit, _ in self.split(" " + word)])
        self[word] = ids
        return ids

    def _merge(self, unit: str) -> bytes:
        """The ids of what the tokenizer never splits before merging, in its signs for bytes."""
        found = self.units.get(unit)
        if found is None:
            found = self.units[unit] = array("I", [t.id for t in self.model.tokenize(unit)]).tobytes()
        return found


class Encoder:
    """Encodes whole texts, each different word once.

    The tokenizer splits before a space that precedes a visible character, and never merges
    across a split, so the ids of a text are those of its words in a row. Texts repeat most
    words, which makes this several times faster than encoding every text from scratch.
    """

    def __init__(self, json: str):
        self.tokenizer = Tokenizer.from_str(json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Words(self.tokenizer)

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null is an empty text."""
        return [np.frombuffer(self._encode(t or ""), dtype=np.uint32) for t in texts]

    def _encode(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text) or any(s in text for s in self.special):
            return self._plain(text)
        if len(self.words) > REMEMBERED:
            self.words = Words(self.tokenizer)
        head, *words = text.split(" ")
        return self._plain(head) + b"".join(map(self.words.__getitem__, words))


def shared_encoder(spark: SparkSession, json: str) -> Broadcast:
    """What ``encoder`` needs on the executors: the tokenizer, sent to each of them once."""
    return spark.sparkContext.broadcast({"json": json})


def encoder(shared: Broadcast) -> Encoder:
    """The encoder of this Python worker, which keeps what it has learnt from task to task."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = Encoder(held["json"])
    return held["encoder"]
