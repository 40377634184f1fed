import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from bookline.llm.lm_scoring import Network, TokenTree, neighbours, score_documents
from bookline.llm.packing import WordEncoder

from .samples import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_held_out_text_scores_above_its_shuffled_words(spark, tokenizer):
    draw = random.Random(1)
    # A made-up language of 3,000 words with a fixed order of their six kinds.
    known = sorted(word[:-4] for word in Tokenizer.from_file(tokenizer).get_vocab() if re.fullmatch("[a-z]{4,}</w>", word))
    words = draw.sample(known, 3000)
    slots = [words[kind::6] for kind in range(6)]
    ordered = [" ".join(draw.choice(slot) for _ in range(12) for slot in slots) for _ in range(3100)]
    held_out = ordered[3000:]
    shuffled = [" ".join(draw.sample(text.split(), len(text.split()))) for text in held_out]
    rows = [*enumerate(ordered + shuffled + ODD_TEXTS)]
    scores = {row.doc_id: row for row in score_documents(documents(spark, rows), tokenizer).collect()}
    better = sum(scores[3000 + i].log_likelihood > scores[3100 + i].log_likelihood for i in range(100))
    assert better >= 95
    odd = [scores[3200 + i] for i in range(len(ODD_TEXTS))]
    encoder = WordEncoder(tokenizer)
    assert [row.n_tokens for row in odd] == [len(encoder.encode(text or "")) // 4 for text in ODD_TEXTS]
    assert odd[0].log_likelihood == 0 and odd[0].mean_log_likelihood is None
    assert scores[0].kept == "x" and scores[0].n_words == 1
    assert score_documents(documents(spark, []), tokenizer).count() == 0


def test_rare_tokens_gain_from_their_neighbours():
    draws = np.random.default_rng(2)
    # Tokens below 1500 and above take turns; each occurs about 40 times.
    tokens = draws.integers(0, 1500, 120_000) + 1500 * (np.arange(120_000) % 2)
    network = Network(TokenTree(np.bincount(tokens, minlength=3000)))
    around = neighbours(tokens, network.none)
    untrained = network.log_probabilities(around[:, 100_000:], tokens[100_000:]).mean()
    for start in range(0, 100_000, 1000):
        network.train(around[:, start : start + 1000], tokens[start : start + 1000])
    gain = network.log_probabilities(around[:, 100_000:], tokens[100_000:]).mean() - untrained
    assert gain > 0.3  # knowing the kind for certain is worth log(2)


@pytest.mark.parametrize("size", [2, 5, 300])
def test_probabilities_add_up_to_one(size):
    draws = np.random.default_rng(3)
    tokens = draws.zipf(1.5, 5000) % size
    network = Network(TokenTree(np.bincount(tokens, minlength=size)))
    around = neighbours(tokens, network.none)
    share = np.exp(network.log_probabilities(around[:, :size], np.arange(size)))
    assert share == pytest.approx((np.bincount(tokens, minlength=size) + 1) / (5000 + size), rel=1e-4)
    network.train(around, tokens)
    same = np.repeat(around[:, 7:8], size, axis=1)
    assert np.exp(network.log_probabilities(same, np.arange(size))).sum() == pytest.approx(1, rel=1e-4)
