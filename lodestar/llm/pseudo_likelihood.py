"""Score documents by a network that guesses each word from both sides.

Words are counted over the whole corpus. The frequent ones have a token of their
own, and the more words the corpus has, the more of them; a rare word costs its
token's probability times that of its spelling. A small network sees the words
before and after a masked one. It first guesses the word's class, then the word
within it. Classes are about equally frequent, so that the most frequent words
have one to themselves and no guess has many choices.

The network is trained where the data are: in every round each task trains a copy
on all its documents, in each of which it guesses some of the words from all the
others, and the copies are averaged. A document's score is the sum of the
logarithms of the probabilities of all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import give_back, spare, staged

SIDES = (-2, -1, 1, 2)
UNITS = 24
#: Words that a task counts before it hands its counts on.
MOST_COUNTED = 500_000
#: Longer words (in bytes) have no token of their own, which bounds the vocabulary's size.
LONGEST = 64
#: Stands between words in their spelling; UTF-8 never has this byte.
EDGE = b"\xff"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all ``texts`` (one column)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        row = lambda: pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
            if len(seen) > MOST_COUNTED:
                yield row()
                seen.clear()
        yield row()

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_costs(pairs: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each byte after another, from counts of both.

    Every byte may follow, so that no word is impossible."""
    return np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))


@dataclass
class Vocabulary:
    """Tokens of frequent words from 1 in falling frequency (0: a rare word), the
    first token of each class and the end of the last, and costs of spelling."""
    known: dict[bytes, int]
    starts: np.ndarray
    spelling: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> Vocabulary:
        """The vocabulary grows with the fourth root of the corpus's words: about 5,000
        for 30 million and 135,000 for 20 trillion."""
        counts = staged(word_counts(texts), "words")
        total = counts.agg(F.sum("n")).first()[0] or 0
        own = counts.where(F.octet_length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(int(64 * total**0.25)).collect()
        known = {bytes(r["word"]): i for i, r in enumerate(own, 1)}

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(2**16, np.int64)
            for batch in batches:
                for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    if word not in known:
                        row = np.frombuffer(EDGE + word + EDGE, np.uint8).astype(np.int64)
                        np.add.at(seen, row[:-1] * 256 + row[1:], n)
            at = np.flatnonzero(seen)
            yield pa.record_batch([pa.array(at), pa.array(seen[at])], names=["pair", "n"])

        found = np.zeros(2**16)
        for r in counts.select("word", "n").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
            found[r["pair"]] = r["n"]
        return cls(known, class_starts(np.array([r["n"] for r in own], np.float64)), spelling_costs(found.reshape(256, 256)))

    def coded(self, text: str | None) -> tuple[bytes, float]:
        """Tokens of a text, four bytes each, and what its rare words' spelling costs."""
        words = words_of(text)
        ids = np.fromiter(map(self.known.get, words, (0 for _ in words)), np.int32, len(words)) if words else np.zeros(0, np.int32)
        rare = np.flatnonzero(ids == 0).tolist()
        if not rare:
            return ids.tobytes(), 0.0
        row = np.frombuffer(EDGE + EDGE.join([words[i] for i in rare]) + EDGE, np.uint8)
        return ids.tobytes(), float(self.spelling[row[:-1], row[1:]].sum())


def class_starts(counts: np.ndarray) -> np.ndarray:
    """Cuts words, given by falling frequency, into classes of about equal frequency.
    Rare words, token 0, are a class of their own."""
    many = np.ceil(np.sqrt(len(counts)))
    share = np.floor((np.cumsum(counts) - counts) / max(1.0, counts.sum()) * many)
    return np.concatenate([[0], np.flatnonzero(np.diff(share, prepend=-1)) + 1, [len(counts) + 1]]).astype(np.int64)


def encode(docs: DataFrame, words: Vocabulary, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of ids (their tokens) and spelling."""
    @F.pandas_udf("ids binary, spelling double")
    def coded(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([words.coded(t) for t in texts], columns=["ids", "spelling"])

    return docs.withColumn(name, coded("text"))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


class Network:
    """Vectors of surrounding words by side (the last of each side stands for no
    word), of classes, and of words within their class."""

    def __init__(self, starts: np.ndarray, raw: np.ndarray | None = None):
        self.starts, self.tokens = starts, int(starts[-1])
        self.class_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        shapes = [(len(SIDES) * (self.tokens + 1), UNITS), (len(starts) - 1, UNITS + 1), (self.tokens, UNITS + 1)]
        sizes = [a * b for a, b in shapes]
        if raw is None:
            rng = np.random.default_rng(1)
            raw = np.concatenate([rng.normal(0, s, n) for s, n in zip((0.3, 0.1, 0.1), sizes)])
        self.raw = raw.astype("f4")
        self.around, self.classes, self.words = self.parts(self.raw, shapes)
        self.seen = self.parts(np.full(len(self.raw), 1e-8, "f4"), shapes)

    @staticmethod
    def parts(raw: np.ndarray, shapes: list[tuple[int, int]]) -> list[np.ndarray]:
        """Views of ``raw``, one after another."""
        ends = np.cumsum([a * b for a, b in shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(raw, ends[:-1]), shapes)]

    def places(self, around: np.ndarray) -> np.ndarray:
        return around + np.arange(len(SIDES)) * (self.tokens + 1)

    def hidden(self, places: np.ndarray) -> np.ndarray:
        """What the network makes of the surroundings; the last column is 1."""
        out = np.ones((len(places), UNITS + 1), "f4")
        out[:, :-1] = np.tanh(sum(self.around[places[:, k]] for k in range(len(SIDES))))
        return out

    def within(self, classes: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Rows (sorted by class) and tokens of each class that has several."""
        edges = np.searchsorted(classes, np.arange(len(self.starts)))
        for c in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.starts) > 1)).tolist():
            yield slice(edges[c], edges[c + 1]), slice(self.starts[c], self.starts[c + 1])

    def log_probabilities(self, around: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each target."""
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        hidden, classes, rows = self.hidden(self.places(around[order])), self.class_of[targets], np.arange(len(targets))
        chance = _softmax(hidden @ self.classes.T)[rows, classes].astype("f8")
        for mine, words in self.within(classes):
            inside = _softmax(hidden[mine] @ self.words[words].T)
            chance[mine] *= inside[np.arange(len(inside)), targets[mine] - words.start]
        out = np.empty(len(order))
        out[order] = np.log(np.maximum(chance, 1e-300))
        return out

    def train(self, around: np.ndarray, targets: np.ndarray, rate: float = 0.1) -> None:
        """One step of gradient descent, shorter where gradients were large before."""
        def step(part: np.ndarray, seen: np.ndarray, slope: np.ndarray) -> None:
            seen += slope**2
            part -= rate * slope / np.sqrt(seen)

        order = np.argsort(targets, kind="stable")
        targets, n = targets[order], np.float32(len(targets))
        places, classes = self.places(around[order]), self.class_of[targets]
        hidden = self.hidden(places)
        wrong = _softmax(hidden @ self.classes.T)
        wrong[np.arange(len(targets)), classes] -= 1
        back = wrong @ self.classes
        step(self.classes, self.seen[1], wrong.T @ hidden / n)
        for mine, words in self.within(classes):
            wrong = _softmax(hidden[mine] @ self.words[words].T)
            wrong[np.arange(len(wrong)), targets[mine] - words.start] -= 1
            back[mine] += wrong @ self.words[words]
            step(self.words[words], self.seen[2][words], wrong.T @ hidden[mine] / n)
        back = back[:, :-1] * (1 - hidden[:, :-1]**2) / n
        # Only vectors of words that occur here change: sum up their rows, sorted by place.
        flat = places.ravel()
        order = np.argsort(flat, kind="stable")
        flat = flat[order]
        first = np.flatnonzero(np.diff(flat, prepend=-1))
        slope, at = np.add.reduceat(back[order // len(SIDES)], first), flat[first]
        self.seen[0][at] += slope**2
        self.around[at] -= rate * slope / np.sqrt(self.seen[0][at])


def surroundings(docs: list[np.ndarray], none: int, chosen: slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ``chosen`` token: those at SIDES (``none`` where a document ends), the token, and its document."""
    gap = max(SIDES)
    sizes = np.array([len(d) for d in docs])
    which = np.repeat(np.arange(len(docs)), sizes)
    place = np.arange(sizes.sum()) + gap * (which + 1)
    row = np.full(sizes.sum() + gap * (len(docs) + 1), none, np.int32)
    row[place] = np.concatenate(docs)
    place = place[chosen]
    return np.stack([row[place + s] for s in SIDES], axis=1), row[place], which[chosen]


def _groups(docs: Iterator[bytes], most: int = 200_000) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Tokens of documents, in lists of about ``most`` tokens, and the documents'
    numbers. Longer documents are cut."""
    held, numbers, size = [], [], 0
    for number, raw in enumerate(docs):
        doc = np.frombuffer(raw, np.int32)
        for i in range(0, len(doc), most):
            held.append(doc[i:i + most])
            numbers.append(number)
            size += len(held[-1])
            if size >= most:
                yield held, numbers
                held, numbers, size = [], [], 0
    if held:
        yield held, numbers


def _summed(copies: DataFrame) -> DataFrame:
    """Adds up rows of (weight, network) in each partition, one at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0.0, None
        for batch in batches:
            for w, raw in zip(*(c.to_pylist() for c in batch.columns)):
                share = np.frombuffer(raw, "f4")
                total = share.astype("f8") * w if total is None else total + share * w
                weight += w
        if total is not None:
            yield pa.record_batch([pa.array([weight]), pa.array([(total / weight).astype("f4").tobytes()], pa.binary())], names=["weight", "network"])

    return copies.mapInArrow(add, "weight double, network binary")


def fit(coded: DataFrame, starts: np.ndarray, rounds: int = 3, masked: int = 9) -> Network:
    """Train on all documents of ``coded`` (one binary column ``ids``); a text counts
    as often as it occurs. Each round guesses every ``masked``-th word, others than
    the round before."""
    network, cores = Network(starts), int(coded.sparkSession.sparkContext.defaultParallelism)
    for turn in range(rounds):
        start = network.raw

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, seen, rng = Network(starts, start), 0, np.random.default_rng(turn)
            for docs, _ in _groups((raw for batch in batches for raw in batch.column(0).to_pylist()), 200_000 * masked):
                around, targets, _ = surroundings(docs, mine.tokens, slice(turn % masked, None, masked))
                order = rng.permutation(len(targets))
                # Steps over fewer words where there are few, so that these teach enough too.
                batch = int(np.clip(len(order) // 48, 64, 4096))
                for i in range(0, len(order), batch):
                    mine.train(around[order[i:i + batch]], targets[order[i:i + batch]])
                seen += len(order)
            if seen:
                yield pa.record_batch([pa.array([float(seen)]), pa.array([mine.raw.tobytes()], pa.binary())], names=["weight", "network"])
            give_back()

        # A few tasks for each core, so that the copies stay few however large the corpus is.
        copies = coded.select("ids").coalesce(4 * cores).mapInArrow(trained, "weight double, network binary")
        # First in a number of groups, so that no task adds up the copies of all others.
        total = _summed(_summed(copies.repartition(cores)).coalesce(1)).first()
        if total is None:
            break
        network = Network(starts, np.frombuffer(total["network"], "f4"))
    return network


def network_scores(docs: list[bytes], network: Network) -> np.ndarray:
    """The summed log-probability of each document's tokens."""
    totals = np.zeros(len(docs))
    for held, numbers in _groups(iter(docs)):
        around, targets, which = surroundings(held, network.tokens)
        for i in range(0, len(targets), 16_384):
            part = slice(i, i + 16_384)
            totals += np.bincount(np.array(numbers)[which[part]], network.log_probabilities(around[part], targets[part]), len(docs))
    return totals


def score(docs: DataFrame, rounds: int = 3) -> DataFrame:
    """``docs`` without their texts, with n_words, log_likelihood (the sum over all
    words) and mean_log_likelihood (NULL without words).

    All documents train the network. NULL texts count as empty, and repeated rows
    get equal scores. Columns named like results are replaced.
    """
    docs = docs.drop("n_words", "log_likelihood", "mean_log_likelihood")
    mine = spare(docs, "coded")
    words = Vocabulary.of(docs.select("text"))
    coded = staged(encode(docs, words, mine).drop("text"), "tokens")
    network = fit(coded.select(F.col(mine)["ids"].alias("ids")), words.starts, rounds)

    @F.pandas_udf("double")
    def scored(ids: pd.Series) -> pd.Series:
        return pd.Series(network_scores(list(ids), network))

    n = (F.octet_length(F.col(mine)["ids"]) / 4).cast("long")
    return (coded.withColumns({"n_words": n, "log_likelihood": scored(F.col(mine)["ids"]) + F.col(mine)["spelling"]})
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))).drop(mine))
