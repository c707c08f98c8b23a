"""The scoring network on a made-up language whose words follow from their neighbours."""

import math
import random

import numpy as np

from lodestar.llm import pseudo_likelihood as p


def sentence(rng, n):
    """Each word is the number after the one before, modulo 40."""
    a = rng.randrange(40)
    return " ".join(f"w{(a + i) % 40}" for i in range(n))


def test_held_out_words_are_guessed(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(rng, 60)) for i in range(1500)], "doc_id long, text string").repartition(3)
    words = p.Vocabulary.of(docs.select("text"))
    assert len(words.known) == 40
    network = p.fit(p.encode(docs, words, "coded").select("coded.ids"), words.starts)
    held_out = [np.frombuffer(words.coded(sentence(rng, 50))[0], np.int32) for _ in range(50)]
    around, targets, _ = p.surroundings(held_out, network.tokens)
    every = np.stack([network.log_probabilities(around, np.full(len(targets), t)) for t in range(network.tokens)], axis=1)
    assert np.allclose(np.exp(every).sum(axis=1), 1, atol=1e-4)
    assert (every.argmax(axis=1) == targets).mean() > 0.95


def test_scores_add_up_and_tell_order_from_disorder(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 80), "x") for i in range(600)]
    mixed = rows[0][1].split()
    rng.shuffle(mixed)
    rows += [(1000, " ".join(mixed), "x"), (1001, None, "x"), (1002, "", None), (0, rows[0][1], "x"), (1003, "w1 " * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = p.score(docs).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert by[0].mean_log_likelihood > by[1000].mean_log_likelihood + 1 and by[0].ids == "x"
    assert by[1001].n_words == by[1002].n_words == 0 and by[1001].mean_log_likelihood is None and by[1001].log_likelihood == 0
    assert by[1003].n_words == 300_000 and len({r.log_likelihood for r in got if r.doc_id == 0}) == 1
    assert p.score(docs.limit(0)).count() == 0


def test_a_single_text_trains_the_network(spark):
    """Guessing among 40 equally frequent words gives a logarithm of -3.7."""
    docs = spark.createDataFrame([(1, sentence(random.Random(6), 20_000))], "doc_id long, text string")
    assert p.score(docs).first().mean_log_likelihood > -2


def plain_probability(network, docs, d, i):
    """The probability of one word, worked out number by number."""
    doc, token = docs[d], docs[d][i]
    state = []
    for u in range(p.UNITS):
        total = 0.0
        for k, side in enumerate(p.SIDES):
            near = doc[i + side] if 0 <= i + side < len(doc) else network.tokens
            total += float(network.around[k * (network.tokens + 1) + near][u])
        state.append(math.tanh(total))
    state.append(1.0)

    def chance(rows, at):
        weights = [math.exp(sum(a * float(b) for a, b in zip(state, row))) for row in rows]
        return weights[at] / sum(weights)

    mine = next(c for c in range(len(network.starts) - 1) if network.starts[c] <= token < network.starts[c + 1])
    first, end = network.starts[mine], network.starts[mine + 1]
    return chance(network.classes, mine) * chance(network.words[first:end], token - first)


def test_scores_equal_a_loop_over_words():
    starts = p.class_starts(np.array([90, 30, 20, 10, 9, 8, 7, 3, 2, 1], float))
    assert starts[0] == 0 and starts[1] == 1 and starts[-1] == 11 and (np.diff(starts) > 1).any()
    network, rng = p.Network(starts), random.Random(3)
    docs = [[rng.randrange(11) for _ in range(n)] for n in (0, 1, 2, 9, 40)]
    for _ in range(20):  # away from the start, where all words are about equally likely
        around, targets, _ = p.surroundings([np.array(d, np.int32) for d in docs], network.tokens)
        network.train(around, targets)
    got = p.network_scores([np.array(d, np.int32).tobytes() for d in docs], network)
    for d, doc in enumerate(docs):
        assert math.isclose(got[d], sum(math.log(plain_probability(network, docs, d, i)) for i in range(len(doc))), abs_tol=1e-3)


def test_the_vocabulary_grows_and_rare_words_are_spelt(spark):
    def corpus(n):
        """Made-up words, the k-th of them about 1/k as frequent as the first."""
        rng = random.Random(n)
        return spark.createDataFrame([(" ".join(f"ab{int(n ** rng.random())}" for _ in range(200)),) for _ in range(n // 200)], "text string")

    small, large = (p.Vocabulary.of(corpus(n)) for n in (2_000, 100_000))
    assert len(large.known) > 1.5 * len(small.known)
    usual, odd = large.coded("ab99999999"), large.coded("qzxv!kw#~j")
    assert usual[0] == odd[0] == bytes(4) and usual[1] > odd[1] + 10


def test_surroundings():
    docs = [np.array(d, np.int32) for d in ([], [1], [2, 3, 4])]
    around, targets, which = p.surroundings(docs, 9)
    assert around.tolist() == [[9] * 4, [9, 9, 3, 4], [9, 2, 4, 9], [2, 3, 9, 9]] and which.tolist() == [1, 2, 2, 2]
    assert targets.tolist() == [1, 2, 3, 4]
