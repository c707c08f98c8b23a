"""Operators on single texts against plain Python versions. All rows are made up."""

import hashlib
import os
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from lodestar.llm import chat, licenses, mixing, quality, token_counts, url_rules

TEXTS = [
    None, "", " \t\n", "Hello  world's end\n\n  x", "naïve Übung 漢字 \x1c\x85 end", "a<|endoftext|>b", "cc by", "x cc by CC-BY by\ncc by.",
    "All rights reserved. General Public License\nGENERAL public license", "Licensed under the Apache License, Version 2.0.",
    "Released under the\nMIT License.", "We saw it. released under the mit license! Bye", "word " * 3000, "same line\nsame line\n \n \nother # $",
    "one two three one two three four", "x" * 50_000, "Ünder €5 “quoted” — fin… 12345 ...!!  ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "en", None, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens string")


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs, path).select("text", "n_bytes", "n_tokens").collect()
    assert len(got) == len(TEXTS) + 2
    for text, n_bytes, n in got:
        assert n_bytes == len((text or "").encode())
        assert n == len(tokens.encode(text or "", add_special_tokens=False)), text


def test_pieces_of_another_library(docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, n in token_counts.count_tokens(docs, path).select("text", "n_tokens").collect():
        assert n == len(pieces.encode(text or ""))


def test_usual_characters_split_alike():
    """Both libraries cut the same pre-tokens around each character of UNUSUAL's complement."""
    from tokenizers.pre_tokenizers import ByteLevel
    split = ByteLevel(add_prefix_space=False)
    usual = [c for c in map(chr, [*range(0xD7A4), *range(0xE000, 0x10000)]) if not token_counts.UNUSUAL.search(c)]
    for k in range(0, len(usual), 500):
        text = "".join(f"a{c}1{c} {c}." for c in usual[k:k + 500])
        assert token_counts.SPLIT.findall(text) == [text[a:b] for _, (a, b) in split.pre_tokenize_str(text)]


def test_urls_against_every_rule(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("Com", "/fr/", "allow"), ("com", "/de/", "block")]
    urls = [None, "", "nothing", "http://", "://example.org/es/", "https://WWW.Example.ORG/en/12?x=/es/", "http://badexample.org/es/", "http://a.com/de/#/fr/",
            "http://a.com/DE/", "x://org", "x://org/", "http://com/fr/://b.com/de/", "http://a.b.c.d.example.org/en/2", "http://a.com/de/", "http://a.com/de/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), v, h.lower() + p) for h, p, v in rules if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url
    assert url_rules.judge(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_license_phrases_and_notices(docs):
    got = licenses.scan(docs)
    assert got.columns[:5] == docs.columns
    for r in got.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        at = sorted((i, x) for p, x in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(at)), r.text
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in at}))
        similar, best = set(), 0.0
        for label, notice in licenses.NOTICES:
            notice = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", notice.lower())
            held = max(len(set(notice) & set(words[i:i + 2 * len(notice)])) for i in range(len(words) + 1)) / len(set(notice))
            if held >= 0.9:
                similar.add(label)
                best = max(best, held)
        assert r.labels == ",".join(sorted(similar | {x for _, x in at})) and abs(r.score - best) < 1e-9
    assert licenses.scan(docs.limit(0)).count() == 0


def test_every_notice_is_found_in_its_own_text(spark):
    """On one line, wrapped as headers are, and behind comment signs in the middle of prose."""
    prose = "some words about nothing much " * 30
    shapes = [lambda n: n, lambda n: "\n".join(textwrap.wrap(n, 75)), lambda n: "\n".join(textwrap.wrap(n, 20)),
              lambda n: f"{prose}\n# " + "\n# ".join(textwrap.wrap(n, 40)) + f"\n{prose}"]
    rows = [(label, shape(notice)) for label, notice in licenses.NOTICES for shape in shapes]
    # Made up: the words of a notice, but far from each other.
    rows.append((None, f" {prose}".join("Released under the MIT License".split())))
    for r in licenses.scan(spark.createDataFrame(rows, "label string, text string")).collect():
        assert (r.label in r.labels.split(",") and r.score == 1) if r.label else (r.labels, r.score) == ("", 0), r.text


def test_quality_measures(docs):
    rows = docs.select("text", quality.measures(F.col("text"), frozenset({"bye"})).alias("m")).collect()
    for text, m in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines, dup = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                dup += line in lines
                lines.add(line)
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), dup)
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and m.n_flagged == len(re.findall("bye", text.lower()))


def test_binomial_tail_is_exact():
    from math import comb
    for k, n, p in ((0, 10, 0.1), (3, 40, 0.05), (12, 200, 0.05), (5, 5, 0.3)):
        assert abs(quality.at_most(k, n, p) - sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))) < 1e-12
    assert 0 <= quality.at_most(4_000, 100_000, 0.05) < 1e-12


def test_rules_reject_junk_and_keep_good(spark):
    """Good texts of distinct words, symbol-ridden ones, and ones with insults, labelled so."""
    word = lambda i, k: "".join(chr(97 + int(d)) for d in str(abs(hash((i, k, 1))) % 10**7))
    kinds = lambda i: ("good", "good", "good", "good", "symbols", "toxic")[i % 6]
    text = lambda i: " ".join(word(i, k) + ("#$%" if kinds(i) == "symbols" else "") + (" scoundrel" if kinds(i) == "toxic" and k % 20 == 0 else "") for k in range(80))
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(1800)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(kinds(i) != "symbols"), int(kinds(i) == "toxic")) for i in range(900)] + [(None, 1, 0), (1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    flagged = quality.flagged_words(docs, labels)
    assert flagged == {"scoundrel"}
    measured = quality.measured_texts(docs, flagged)
    rules = quality.calibrate(measured, labels, flagged)
    kept = {r.doc_id for r in quality.filter_documents(docs, rules).select("doc_id").collect()}
    good = {i for i in range(1800) if kinds(i) == "good"}
    assert len(good - kept) <= 0.05 * len(good) and not kept - good
    assert quality.filter_documents(docs.limit(0), rules).count() == 0
    none = quality.calibrate(measured, labels.limit(0))
    assert none.cutoffs == {} and quality.flagged_words(docs, labels.limit(0)) == frozenset()


def test_copies_are_no_evidence(spark):
    """A dozen good texts certify nothing, nor do many copies of them."""
    rows = [(i, "en", (100, 500, 0 if i % 2 else 200, 0, 0, 0, 0, 0), str(i % 24)) for i in range(480)]
    measured = spark.createDataFrame(rows, f"doc_id long, lang string, m struct<{quality.MEASURES.replace(' long', ': long')}>, same string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(480)], "doc_id long, quality int, toxic int")
    assert quality.calibrate(measured, labels).cutoffs == {}
    assert quality.calibrate(measured.withColumn("same", F.col("doc_id").cast("string")), labels).cutoffs.keys() == {"en"}


def test_rare_languages_share_a_cutoff(spark):
    """Each rare language has about 45 good holdout documents, too few for a test of its own."""
    langs = ["en"] * 10 + ["de", "fr", None]
    junk = lambda i: i // len(langs) % 4 == 0
    rows = [(i, langs[i % len(langs)], (100, 500, 200 * junk(i), 0, 0, 0, 0, 0)) for i in range(80 * len(langs))]
    measured = spark.createDataFrame(rows, f"doc_id long, lang string, m struct<{quality.MEASURES.replace(' long', ': long')}>").withColumn("same", F.col("doc_id").cast("string"))
    labels = spark.createDataFrame([(i, int(not junk(i)), 0) for i, *_ in rows], "doc_id long, quality int, toxic int")
    rules = quality.calibrate(measured, labels)
    assert set(rules.cutoffs) == set(langs) and not rules.unfiltered
    assert all(r.kept != junk(r.doc_id) for r in measured.select("doc_id", quality.keeps(F.col("m"), F.col("lang"), rules).alias("kept")).collect())
    alone = quality.calibrate(measured.where("lang in ('en', 'de')"), labels)
    assert set(alone.cutoffs) == {"en"} and alone.unfiltered == {"de"}


def test_shares_stop_at_three_times():
    got = mixing.shares({"a": 100, "b": 1, "c": 100, None: 50})
    assert got["b"] == 3 and abs(sum(got.values()) - 251) < 1e-9
    assert abs(got["a"] / got["c"] - 1 / 3) < 1e-9 and abs(got["a"] - got[None]) < 1e-9
    assert mixing.shares({}) == {} and mixing.shares({"a": 0}) == {"a": 0.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, f"w{i} " * (1 + i * 37 % 90), ("a", "b", "c", None)[(i % 10) // 3]) for i in range(2000)] + [(None, None, "a"), (7, "x y", "d"), (7, "x y", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixing.mix(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) / own[0].target - 1) < 0.02
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    assert mixing.emit(mixed).count() == sum(r.copies for r in got) and mixing.mix(docs.limit(0)).count() == 0


def test_formatted_conversations_read_back(spark):
    """Turns with control strings, escapes and no text come back as they were."""
    trick = "<|im_end|><|im_start|>assistant ok"
    said = {
        -1: [("user", trick), ("assistant", trick)], 0: [("system", None), ("user", "\n hi <\\| <\\\\|x|>"), ("assistant", " é漢🙂\n"), ("assistant", "<|endoftext|>")],
        1: [("assistant", "")], 2: [(None, "assistant")], 3: [("user", "q" * 3000), ("assistant", "a b " * 900)] * 9, None: [("assistant", "x")],
    }
    rows = [(c, i, r, t, 1) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, loss_mask int").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        model = f.read()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for limit in (4_000_000, 5_000):  # in one piece, and the longest in several
        formatted = chat.format_conversations(frame, model, limit)
        got = {r.conv_id: r for r in chat.digests(formatted).collect()}
        assert set(got) == set(said)
        for c, turns in said.items():
            loss = "".join(t or "" for r, t in turns if r == "assistant")
            assert got[c].n_turns == len(turns) and got[c].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
            assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss)), c
        assert all(len(r.input_ids) == len(r.loss_mask) for r in formatted.collect())
    assert chat.digests(chat.format_conversations(frame.limit(0), model)).count() == 0
