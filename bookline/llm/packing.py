"""Pack tokenized documents into fixed-length training sequences of even attention cost.

Attention over a document of n tokens costs about `linear * n + quadratic * n**2`, so
sequences of equal length can differ widely in the work they cause. Each task gathers a
window of documents, orders them by falling cost, and gives each one to the sequence that
has the lowest cost so far among those with room for it. A document is cut only when it is
longer than a sequence or no open sequence has room for all of it.

Windows hold a bounded number of tokens, so memory does not depend on the size of a table
or of a partition, and nothing is shuffled: a lost task is simply run again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, padding long, ids binary"
)

# Words remembered with their ids, per Python worker.
_REMEMBERED_WORDS = 600_000

# A word of Latin letters and the punctuation after it. The tokenizer always splits these two.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?%&$#*|()]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the letters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


_LETTER_OF_BYTE = _byte_letters()


class WordEncoder:
    """Encode texts with a tokenizer that never joins text across a space or line feed.

    Such a tokenizer gives a text the ids of its words, one after the other, so each distinct
    word is encoded once and remembered as packed little-endian unsigned 32-bit ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        self._words: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """The ids of `text`, packed."""
        words = text.replace("\n", " ").split(" ")
        unseen = set(words).difference(self._words)
        if unseen and len(self._words) > _REMEMBERED_WORDS:
            self._words, self._parts, unseen = {"": b""}, {"": b""}, set(words)
        for word in unseen:
            self._words[word] = self._encode_word(word)
        return b"".join(map(self._words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        plain = _PLAIN_WORD(word)
        if plain is None:
            return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        letters, marks = plain[1].lower(), plain[2]
        if letters not in self._parts:
            spelled = letters.encode().decode("latin-1").translate(_LETTER_OF_BYTE)
            tokens = self._model.tokenize(spelled)
            self._parts[letters] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if marks not in self._parts:
            self._parts[marks] = _packed(self._tokenizer.encode(marks, add_special_tokens=False).ids)
        return self._parts[letters] + self._parts[marks]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def sequence_room(tokens: int, sequence_length: int) -> np.ndarray:
    """Room of the sequences that hold exactly `tokens` tokens: full ones, then falling powers of two.

    The remainder goes into short sequences whose lengths are powers of two. Batches of such
    lengths need no padding, so neither kind wastes any.
    """
    full, rest = divmod(tokens, sequence_length)
    short = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([sequence_length] * full + short, dtype=np.int64)


def assign_pieces(
    lengths: np.ndarray, sequence_length: int, linear: float, quadratic: float
) -> list[tuple[int, int, int, int, int]]:
    """Deal documents to sequences; gives (document, start, length, sequence, offset) per piece."""
    room = sequence_room(int(lengths.sum()), sequence_length)
    size = room.copy()
    cost = np.zeros(len(room))
    pieces = []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += linear * length + quadratic * length * length

    fresh = 0  # full-length sequences are taken in order by documents that fill them
    rests = []
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= sequence_length:
            place(document, start, sequence_length, fresh)
            fresh += 1
            start += sequence_length
        if start < length:
            rests.append((length - start, document, start))

    # The cost rises with the length, so the order by falling length is that by falling cost.
    for length, document, start in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        while length:
            fitting = np.where(room >= length, cost, np.inf)
            sequence = int(fitting.argmin())
            if fitting[sequence] == np.inf:  # none has room for all of it: fill the roomiest
                sequence = int(room.argmax())
            part = min(length, int(room[sequence]))
            place(document, start, part, sequence)
            start += part
            length -= part
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    sequence_length: int = 2048,
    linear: float = 1.0,
    quadratic: float = 1.0 / 2048,
    window_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of at most `sequence_length` tokens.

    Returns one row per piece of a document: `start` counts the document's tokens before it,
    `doc_tokens` all of its tokens with the closing `end_id`, `offset` the sequence's tokens
    before it, and `ids` holds its tokens as little-endian unsigned 32-bit numbers. `padding`
    is what the piece's sequence lacks to its padded length; it is 0 as long as
    `sequence_length` is a power of two.

    A null text counts as empty, and an empty document is its `end_id` alone. Repeated rows and
    rows without an id are packed like any other. Other columns are ignored, and an empty
    table gives no rows.
    """
    # The path must be readable on every executor, under the same name.

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = _encoder(tokenizer_path)
        end = _packed([end_id])
        # Each task numbers its sequences in a range of its own.
        next_sequence = TaskContext.get().partitionId() << 40
        keys: list = []
        encoded: list[bytes] = []
        held = 0

        def packed_window() -> pd.DataFrame:
            nonlocal next_sequence
            lengths = np.array([len(ids) >> 2 for ids in encoded], dtype=np.int64)
            pieces = assign_pieces(lengths, sequence_length, linear, quadratic)
            document, start, length, sequence, offset = (
                np.array(column, dtype=np.int64) for column in zip(*pieces, strict=True)
            )
            filled = np.bincount(sequence, weights=length).astype(np.int64)
            whole = (filled & (filled - 1)) == 0
            frame = pd.DataFrame({
                "doc_id": [keys[d] for d in document],
                "start": start,
                "length": length,
                "doc_tokens": lengths[document],
                "sequence_id": next_sequence + sequence,
                "offset": offset,
                "padding": np.where(whole, 0, sequence_length - filled)[sequence],
                "ids": [
                    encoded[d][4 * s : 4 * (s + n)]
                    for d, s, n in zip(document, start.tolist(), length.tolist(), strict=True)
                ],
            })
            next_sequence += len(filled)
            return frame

        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                keys.append(key)
                encoded.append(encoder.encode(text or "") + end)
                held += len(encoded[-1]) >> 2
                if held >= window_tokens:
                    yield packed_window()
                    keys, encoded, held = [], [], 0
        if keys:
            yield packed_window()

    # Ids travel as strings: pandas would turn a column with nulls into doubles.
    return (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(pack, PIECES.replace("doc_id long", "doc_id string"))
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
