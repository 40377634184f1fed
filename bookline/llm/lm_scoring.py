"""Score documents by how well a small bidirectional network predicts each of their tokens.

The network sees the two tokens before and the two tokens after a place and predicts the token in it.
The sum of the log-probabilities of a document's tokens, each given its neighbours on both sides, is
its pseudo-log-likelihood: high for ordinary text, low for word salad and junk.

A token's probability is that of its path through a binary tree over the tokenizer's vocabulary, with
frequent tokens near the top. At each fork, the turn depends on the neighbours' learned vectors and, before
anything is learned, only on how often the tokens on either side occur. So every token is predicted
itself, rare ones too, and words that the tokenizer does not know are predicted by their parts.

Counts and training cover all documents. Each task trains on its own part, from the same start, and
each vector is averaged over the tasks, weighted by how often they used it. The vocabulary bounds what
reaches the driver: one count and three vectors a token.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.llm.packing import WordEncoder
from bookline.plans.workspace import run_dir, write_table

WIDTH = 16
REACH = 2
FAR = 0.5  # weight of the neighbours that are not adjacent
_BATCH_TOKENS = 2048
_RATE = 0.3
# Tasks start from the same random vectors. Large ones keep what the tasks learn alike enough to be averaged.
_START_SPREAD = 0.3
_UPPER_FORKS = 32


class TokenTree:
    """A binary tree over tokens, built by joining the two rarest parts again and again.

    The forks come in rising order of how often they are passed. The last ones, which most paths
    consist of, are kept as a table of turns (`upper`: -1, 1, or 0 where a token's path does not
    pass), the others as lists of forks and turns.
    """

    def __init__(self, counts: np.ndarray):
        size = len(counts)
        parents, turns = np.zeros(2 * size, dtype=np.int64), np.zeros(2 * size, dtype=np.int8)
        self.odds = np.zeros(size - 1, dtype=np.float32)
        parts = [(count + 1, token) for token, count in enumerate(counts.tolist())]
        heapq.heapify(parts)
        for fork in range(size, 2 * size - 1):
            (rarer, left), (commoner, right) = heapq.heappop(parts), heapq.heappop(parts)
            parents[[left, right]], turns[[left, right]] = fork, (-1, 1)
            self.odds[fork - size] = np.log(commoner / rarer)
            heapq.heappush(parts, (rarer + commoner, fork))
        self.lower = max(size - 1 - _UPPER_FORKS, 0)
        self.upper = np.zeros((size, size - 1 - self.lower), dtype=np.int8)
        tokens, at, steps = np.arange(size), np.arange(size), []
        while len(tokens):
            forks, sides = parents[at] - size, turns[at]
            top = forks >= self.lower
            self.upper[tokens[top], forks[top] - self.lower] = sides[top]
            steps.append((tokens[~top], forks[~top], sides[~top]))
            left = forks < size - 2
            tokens, at = tokens[left], forks[left] + size
        owners, forks, sides = (np.concatenate(part) for part in zip(*steps, strict=True))
        order = np.argsort(owners, kind="stable")
        self.forks, self.turns = forks[order], sides[order].astype(np.float32)
        self.lengths = np.bincount(owners, minlength=size)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def lower_paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lower forks and turns of the tokens' paths, one after the other, and the place in `tokens` of each."""
        lengths = self.lengths.take(tokens)
        firsts = np.cumsum(lengths) - lengths
        places = np.repeat(self.starts.take(tokens) - firsts, lengths) + np.arange(int(lengths.sum()))
        return self.forks.take(places), self.turns.take(places), np.repeat(np.arange(len(tokens)), lengths)


def _sums(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct `rows`, which are sorted, with the sum of their `values` and their number."""
    starts = np.flatnonzero(np.diff(rows.astype(np.int64), prepend=-1))
    sums = np.add.reduceat(values, starts, axis=0) if len(rows) else values
    return rows[starts], sums, np.diff(starts, append=len(rows))


class Vectors:
    """A table of learned vectors; `uses` counts how often training used each."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.uses = np.zeros(len(values), dtype=np.int64)
        self._squares = np.ones(len(values), dtype=np.float32)

    def move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """One step of AdaGrad; a row may occur several times."""
        small = rows.astype(np.min_scalar_type(len(self.values)))  # short numbers are sorted faster
        order = np.argsort(small, kind="stable")
        self.move_each(*_sums(slopes.take(order, axis=0), small.take(order)))

    def move_each(self, rows: np.ndarray, slopes: np.ndarray, uses: np.ndarray) -> None:
        """One step of AdaGrad for distinct rows."""
        self.uses[rows] += uses
        self._squares[rows] += (slopes * slopes).mean(axis=1)
        self.values[rows] += _RATE * slopes / np.sqrt(self._squares[rows])[:, None]


class Network:
    """Vectors of tokens as left and as right neighbours, and of forks. The last neighbour stands for no token."""

    def __init__(self, tree: TokenTree):
        self.tree, self.none = tree, len(tree.lengths)
        draws = np.random.default_rng(0)
        self.left, self.right = (
            Vectors(draws.normal(0, _START_SPREAD, (self.none + 1, WIDTH)).astype(np.float32)) for _ in range(2)
        )
        self.outer = Vectors(np.zeros((self.none - 1, WIDTH), dtype=np.float32))

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        left, right = self.left.values, self.right.values
        far, near, after, later = around
        hidden = left.take(near, axis=0) + right.take(after, axis=0)
        hidden += FAR * (left.take(far, axis=0) + right.take(later, axis=0))
        hidden = np.tanh(hidden)
        hidden[:, 0] = 1  # so that forks also learn a part that no neighbour changes
        return hidden

    def _upper(self, hidden: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The turns at the upper forks, and how strongly the network leans to them."""
        turns = self.tree.upper.take(middle, axis=0).astype(np.float32)
        leans = hidden @ self.outer.values[self.tree.lower :].T
        leans += self.tree.odds[self.tree.lower :]
        leans *= turns
        return turns, leans

    def _lower(self, seen: np.ndarray, outer: np.ndarray, forks: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return turns * (np.einsum("ij,ij->i", seen, outer) + self.tree.odds.take(forks))

    def log_probabilities(self, around: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """The log-probability of each token in `middle`, given its neighbours."""
        hidden = self._hidden(around)
        turns, leans = self._upper(hidden, middle)
        logs = -np.einsum("ij,ij->i", _softplus(-leans), np.abs(turns)).astype(np.float64)
        forks, turns, owners = self.tree.lower_paths(middle)
        leans = self._lower(hidden.take(owners, axis=0), self.outer.values.take(forks, axis=0), forks, turns)
        return logs - np.bincount(owners, _softplus(-leans), len(middle))

    def train(self, around: np.ndarray, middle: np.ndarray) -> None:
        """One step of AdaGrad on a batch."""
        hidden = self._hidden(around)
        turns, leans = self._upper(hidden, middle)
        missed = turns / (1 + np.exp(np.minimum(leans, 80)))
        back = missed @ self.outer.values[self.tree.lower :]
        upper = (np.arange(self.tree.lower, self.none - 1), missed.T @ hidden, np.count_nonzero(turns, axis=0))

        forks, turns, owners = self.tree.lower_paths(middle)
        seen, outer = hidden.take(owners, axis=0), self.outer.values.take(forks, axis=0)
        missed = (turns / (1 + np.exp(np.minimum(self._lower(seen, outer, forks, turns), 80))))[:, None]
        rows, sums, _ = _sums(missed * outer, owners)
        back[rows] += sums
        back *= 1 - hidden * hidden

        self.outer.move(forks, missed * seen)
        self.outer.move_each(*upper)
        far, near, after, later = around
        back = np.concatenate([back, FAR * back])
        self.left.move(np.concatenate([near, far]), back)
        self.right.move(np.concatenate([after, later]), back)


def _softplus(x: np.ndarray) -> np.ndarray:
    """log(1 + e**x), where x counts as 80 at most, so that no turn is quite impossible."""
    return np.log1p(np.exp(np.minimum(x, 80)))


def neighbours(tokens: np.ndarray, none: int) -> np.ndarray:
    """The tokens two before, one before, one after and two after each place of a document."""
    padded = np.pad(tokens, REACH, constant_values=none)
    return np.stack([padded[REACH + step : REACH + step + len(tokens)] for step in (-2, -1, 1, 2)])


def _tokens(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, dtype="<u4").astype(np.int64)


def count_tokens(ids: DataFrame, size: int) -> np.ndarray:
    """How often each of the `size` tokens occurs in the packed `ids`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_tokens(b"".join(batch["ids"])), minlength=size)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"token": seen, "n": counts[seen]})

    totals = ids.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, dtype=np.int64)
    counts[totals["token"].to_numpy(np.int64)] = totals["n"]
    return counts


def train_network(ids: DataFrame, tree: TokenTree) -> Network:
    """A network trained once on every document of packed `ids`: by each task on its part, then averaged."""
    shared = ids.sparkSession.sparkContext.broadcast(tree)
    names, parts = [f"v{i}" for i in range(WIDTH)], ["left", "right", "outer"]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network(shared.value)
        held: list[np.ndarray] = []
        size = 0

        def learn() -> None:
            around, middle = np.concatenate([neighbours(tokens, network.none) for tokens in held], axis=1), np.concatenate(held)
            for start in range(0, len(middle), _BATCH_TOKENS):
                network.train(around[:, start : start + _BATCH_TOKENS], middle[start : start + _BATCH_TOKENS])

        for batch in batches:
            for packed in batch["ids"]:
                held.append(_tokens(packed))
                size += len(held[-1])
                if size >= _BATCH_TOKENS:
                    learn()
                    held, size = [], 0
        if size:
            learn()
        for part in parts:
            vectors = getattr(network, part)
            rows = np.flatnonzero(vectors.uses)
            uses = vectors.uses[rows].astype(np.float64)
            found = pd.DataFrame(vectors.values[rows] * uses[:, None], columns=names)
            yield found.assign(part=part, row=rows, uses=uses)

    trained = ids.mapInPandas(train, ", ".join(f"{name} double" for name in names) + ", part string, row long, uses double")
    means = trained.groupBy("part", "row").agg(*[(F.sum(name) / F.sum("uses")).cast("float").alias(name) for name in names])
    network = Network(tree)
    for part, found in means.toPandas().groupby("part"):
        getattr(network, part).values[found["row"].to_numpy(np.int64)] = found[names].to_numpy(np.float32)
    return network


def score_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add to `docs` (text, ...) the columns `n_tokens`, `log_likelihood` (a sum) and `mean_log_likelihood`.

    `tokenizer` is the path of a tokenizer file that every executor can read (see `packing.WordEncoder`).
    The model is trained on `docs` itself. A text that is null or has no tokens has 0 tokens, the sum 0
    and no mean. Repeated rows count as often as they occur. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "log_likelihood", "mean_log_likelihood"]
    own = [name for name in docs.columns if name not in added]
    packed = "_" * (1 + max(map(len, own)))  # longer than any column's name

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(tokenizer)
        for texts in batches:
            yield pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

    tokenized = write_table(docs.select(*own, encode("text").alias(packed)), f"{run_dir(spark, 'likelihoods')}/tokens")
    ids = tokenized.select(F.col(packed).alias("ids"))
    tree = TokenTree(count_tokens(ids, WordEncoder(tokenizer).size))
    model = spark.sparkContext.broadcast(train_network(ids, tree))

    @F.pandas_udf("n_tokens long, log_likelihood double")
    def score(documents: pd.Series) -> pd.DataFrame:
        network, rows = model.value, []
        for ids in documents:
            tokens = _tokens(ids)
            around, total = neighbours(tokens, network.none), 0.0
            for start in range(0, len(tokens), _BATCH_TOKENS):
                part = slice(start, start + _BATCH_TOKENS)
                total += float(network.log_probabilities(around[:, part], tokens[part]).sum(dtype=np.float64))
            rows.append((len(tokens), total))
        return pd.DataFrame(rows, columns=["n_tokens", "log_likelihood"])

    scored = tokenized.withColumn(packed, score(packed))
    tokens, total = (F.col(packed)[name] for name in added[:2])
    return scored.select(
        *own, tokens.alias("n_tokens"), total.alias("log_likelihood"), F.when(tokens > 0, total / tokens).alias("mean_log_likelihood")
    )
