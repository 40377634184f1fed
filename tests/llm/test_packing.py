import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bookline.llm.packing import assign_pieces, pack_documents

from .samples import ODD_TEXTS, documents, texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_give_back_every_document(spark):
    rows = [*enumerate(texts(60) + ODD_TEXTS + ["<|endoftext|> isn't it's 12 x's"]), (None, "no id"), (3, "same id")]
    tokenizer = Tokenizer.from_file(PATH)
    pieces = pack_documents(documents(spark, rows), PATH, window_tokens=5000, sequence_length=256).collect()

    found, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        found[piece.doc_id].append((piece.doc_tokens, piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for number, text in rows:
        if number not in (None, 3):
            parts = sorted(found[number])
            ids = [token for _, _, part in parts for token in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert [start for _, start, _ in parts] == np.cumsum([0, *(len(part) for *_, part in parts[:-1])]).tolist()
            assert {total for total, *_ in parts} == {len(ids)}
    assert len(found[None]) >= 1 and len({total for total, *_ in found[3]}) == 2
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and (end & (end - 1)) == 0  # no sequence needs padding


def test_costs_are_even_and_few_documents_are_cut():
    lengths = np.random.default_rng(5).integers(20, 1200, 2000)
    pieces = assign_pieces(lengths, 2048, 1.0, 1 / 2048)
    cost, size = defaultdict(float), defaultdict(int)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += length + length**2 / 2048
        size[sequence] += length
    full = [cost[sequence] for sequence, tokens in size.items() if tokens == 2048]
    assert np.std(full) < 0.1 * np.mean(full)
    assert len(pieces) < 1.5 * len(lengths)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_small_tables(spark, rows):
    assert pack_documents(documents(spark, rows), PATH).count() == len(rows)
