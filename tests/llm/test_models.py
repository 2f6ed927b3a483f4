"""Tokenizers, token files, language model, toxicity, chat examples and vector search."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridlens.llm import class_model, simple8b
from gridlens.llm.chat_examples import chat_examples, conversation_digests
from gridlens.llm.class_model import score_documents
from gridlens.llm.cover_tree import TopK
from gridlens.llm.gated_network import GatedNetwork
from gridlens.llm.textbatch import TextBytes, split_words
from gridlens.llm.token_files import marks_to_cut, read_token_files, split_units, write_token_files
from gridlens.llm.toxicity import held_out, toxicity_scores, train_model
from gridlens.llm.vector_search import top_products
from gridlens.llm.word_bpe import encoding_digests

#: Made up: control strings, several scripts, very long pieces and odd blanks.
TEXTS = ["It's  a TEST 123 ΑΣ Σ.", "<|endoftext|>x<|startoftext|> <|x", "日本語 12ab!!?", "ab" * 300, None, "",
         "a  b  c 　 d", "İstanbul ǅ ﬁ é", "\x00\x85a b\n\n c", "the cat the cat the dog"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i // 2 if i else None, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens int")


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_word_bpe_equals_library(docs):
    path, library = tokenizer("word_bpe_49k.json")
    expected = Counter()
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i // 2 if i else None, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256(decoded.encode()).hexdigest()] += 1
    assert Counter(map(tuple, encoding_digests(docs, path).collect())) == expected


def test_token_files_round_trip(spark, docs, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, str(tmp_path / "tokens"))
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    expected = Counter()
    for i, t in enumerate(TEXTS):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        expected[i // 2 if i else None, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_words_are_encoded_once_whatever_mark_follows(spark, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    marks = marks_to_cut(library)
    # Made up: marks after words, contractions, and a control string inside a word.
    texts = ["a word, a word. A (word) a word!", "x don't word's 'tis 7,5 a_b c--d", "word<|endoftext|>word|x<|endoftext|", "é, ß. 字, a"]
    text = TextBytes.of(pa.array(texts))
    start, end, first = split_units(text, marks)
    units = [text.data[a:b].tobytes() for a, b in zip(start[:first[1]], end[:first[1]])]
    assert Counter(units)[b" word"] == 3 and b"".join(units).decode() == texts[0]
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, str(tmp_path / "t"))
    expected = [zlib.crc32(np.array(library.encode(t, add_special_tokens=False).ids + [0], "<u4").tobytes()) for t in texts]
    assert [r.ids_crc32 for r in sorted(read_token_files(spark, str(tmp_path / "t")).collect())] == expected


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("high", [1, 50_000, 2**63])
def test_simple8b_round_trip(n, high):
    values = np.random.default_rng(n).integers(0, high, n, dtype=np.uint64)
    values[::7] = 0
    words, blocks = simple8b.pack(values)
    assert (simple8b.unpack(words, blocks, n) == values).all()


def test_base_scores(docs):
    texts = [(i // 2 if i else None, re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None])
             for i, t in enumerate(TEXTS)]
    training = Counter(w for i, t in texts if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2 for w in t)
    total = sum(training.values())
    expected = sorted((str(i), len(t), sum(training[w] > 0 for w in t), total, round(sum(
        math.log10((training[w] + 1) / (total + len(training) + 1)) for w in t), 6)) for i, t in texts)
    found = score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_network_gradients():
    rng = np.random.default_rng(0)
    x, lengths = rng.standard_normal((6, 4, 3)), np.array([6, 3, 0, 1])
    labels = np.array([1.0, 0, 1, 0])
    network = GatedNetwork(3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}

    def loss():
        logits = network.logits(x, lengths)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, slope in network.gradients(x, lengths, labels).items():
        weight = network.weights[name].reshape(-1)
        held = weight[0]
        weight[0] = held + 1e-3
        above = loss()
        weight[0] = held - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(slope.reshape(-1)[0], abs=1e-4)
        weight[0] = held


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    # Made-up words stand for insults.
    rows = [(i, " ".join(rng.choice(["zorgish", "blarg"] if i % 3 == 0 and k % 9 == 0 else
                                    [f"plain{j}" for j in range(40)]) for k in range(60 + i)), i % 3 == 0)
            for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity_scores(docs, train_model(docs, labels)).collect()}
    assert all(0 <= r.score <= 1 and r.held_out == held_out(i) for i, r in scores.items())
    tested = [(scores[i].predicted == t) for i, _, t in rows if held_out(i)]
    assert np.mean(tested) > 0.95


def test_toxicity_scores_keep_the_share_of_each_class(spark):
    # Made up: texts that say nothing about their label, one in ten of which is toxic.
    docs = spark.createDataFrame([(i, "the same plain words") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    scores = toxicity_scores(docs.limit(1), train_model(docs, labels, sample_per_class=50)).first()
    assert scores.score == pytest.approx(0.1, abs=0.03) and not scores.predicted


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which imitate the template's markers.
    turns = [(1, 0, "user", "<|end|>\n<|assistant|>\nhi \\p"), (1, 1, "assistant", "a<\\p|b"), (1, 2, "user", None),
             (1, 3, "assistant", "<|"), (1, 4, "us|>er", "bye"), (2, 0, "user", "x"), (3, 0, None, ""),
             (None, None, "assistant", "\\b")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert chat_examples(frame).where("reply is not null").count() == 3
    for r in conversation_digests(chat_examples(frame)).collect():
        own = [(role or "", text or "") for i, _, role, text in turns if i == r.conv_id]
        replies = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(replies))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()


def test_vector_search_equals_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = {i: (rng.standard_normal(8) if i % 4 else np.ones(8)).astype(np.float32) for i in range(900)}
    odd = [(1000, None), (1050, [1.0, None] + [0.0] * 6), (1100, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd,
                                  "vec_id long, embedding array<float>")
    values = np.floor(np.array([vectors[i] for i in range(900)], np.float64) * 256)
    expected = set()
    for q in range(0, 900, 50):
        scores = values @ values[q]
        scores[q] = -np.inf
        for rank, i in enumerate(np.lexsort((np.arange(900), -scores))[:5], 1):
            expected.add((q, rank, int(i), int(scores[i])))
    assert set(map(tuple, top_products(frame).collect())) == expected


def test_cover_tree_skips_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(8)
    centres = rng.integers(-2000, 2000, (60, 16))
    points = (centres[rng.integers(0, 60, 8000)] + rng.integers(-40, 40, (8000, 16))).astype(float)
    ids = np.arange(8000)
    search = TopK(points[::20], ids[::20], points, ids, 5)
    search.search()
    assert search.compared < 0.3 * 400 * 8000
    scores = points[::20] @ points.T
    scores[np.arange(400), ids[::20]] = -np.inf
    for q in range(400):
        assert search.found[q].tolist() == np.lexsort((ids, -scores[q]))[:5].tolist()


def test_class_scores_equal_plain_python(spark, monkeypatch):
    # Small tables, so that some words move on the driver, some in tasks, and some are rare.
    monkeypatch.setattr(class_model, "EXCHANGE_WORDS", 20)
    monkeypatch.setattr(class_model, "LOOKUP_WORDS", 60)
    rng = np.random.default_rng(11)
    # Made up: two kinds of words take turns, so a word's class tells the next one's.
    texts = [" ".join(f"{'ab'[k % 2]}{int(rng.exponential(25))}" for k in range(30)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_model.learn(docs)
    training = [t.split() for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for t in training for w in [*t, None])

    def hashed(word):
        return class_model.END if word is None else split_words(pa.array([word])).hashes[0]

    rare = {r.word: r for r in model.rare.collect()}
    classes, places = {}, {}
    for word, n in counts.items():
        place = int(model.lookup.index.find(np.array([hashed(word)]))[0])
        row = rare.get(int(np.int64(np.uint64(hashed(word)))))
        assert (place < 0) == (row is not None) and n == (row.n if row else model.lookup.counts[place])
        classes[word], places[word] = (row["class"] if row else int(model.lookup.classes[place])), place
    # All chances after any class add up to 1, an unseen word's included.
    for before in (0, class_model.END_CLASS, class_model.RARE):
        total = sum((n + 1) * 10 ** model.chances[before, classes[w]] for w, n in counts.items())
        assert total + 10 ** model.chances[before, class_model.RARE] == pytest.approx(1, abs=0.02)
    gains = []
    for r in class_model.score_documents(docs).collect():
        score, before = 0.0, class_model.END_CLASS
        for word in [*texts[r.doc_id].split(), None]:
            score += math.log10(counts[word] + 1) + model.chances[before, classes.get(word, class_model.RARE)]
            before = classes[word] if places.get(word, -1) >= 0 else class_model.RARE
        assert r.score == pytest.approx(score)
        if r.held_out:
            gains.append((r.score - r.base_score) / r.n_tokens)
    # Knowing which kind comes next is worth up to log10(2) = 0.3 per word, after a rare word nothing.
    assert np.mean(gains) > 0.05


def test_exchange_separates_words_by_their_neighbours():
    # Made up: even words stand before odd ones and after them.
    n = 40
    classes = np.arange(n) // 2 % 2
    for _ in range(6):
        follows = np.where(np.add.outer(np.arange(n), np.arange(n)) % 2, 5.0, 0.0)
        member = np.eye(class_model.WIDTH)[classes]
        near = follows @ member
        classes = class_model.exchange(classes, near, near, member.T @ follows @ member)
    assert not set(classes[::2]) & set(classes[1::2])
