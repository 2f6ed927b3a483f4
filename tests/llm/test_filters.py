"""Deduplication, quality and packing against brute force over small made-up corpora."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridlens.llm.near_duplicates import keep_one_per_group, near_duplicates
from gridlens.llm.packing import _pack, pack_documents, packed_documents
from gridlens.llm.quality_rules import keep_good, measure, quality_verdicts
from gridlens.llm.repeated_passages import removal_digests, remove_repeats

SCHEMA = "doc_id long, text string, source string, words long, row string"
WORD = re.compile(r"[^ \t-\r]+")


def text(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


#: Made up: copies, light edits, a shared passage, repeated and missing ids, odd texts.
ROWS = [
    (1, text(0, 120), "a"), (2, text(0, 120), "a"), (3, text(0, 118) + " x y", "b"),
    (4, text(500, 60) + " " + text(20, 70), "b"), (5, "word " * 90, "a"), (6, None, None),
    (7, "", "a"), (8, " \t\n", "a"), (9, "two words", "a"), (9, "two words", "a"),
    (10, text(900, 3000), "c"), (None, text(0, 120), "a"), (11, "Two WORDS", None),
    (12, "a\nb\n\na\n# $", "a"), (13, "é ü\x85ß " * 30, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0, "clash") for r in ROWS], SCHEMA)


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, t, _ in ROWS:
        if i is not None:
            words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            sets[i] = shingles(words)
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.component_id, r.n_shingles) == (group[r.doc_id], len(sets[r.doc_id]))
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert 2 not in {r.doc_id for r in kept.collect()}


def test_one_stays_of_copies_from_80_percent_up(spark):
    # 90 of 110, 88 of 112 and 100 of 100 shingles in common with the first text.
    rows = [(1, text(0, 104)), (2, text(10, 104)), (3, text(-12, 104)), (4, text(0, 104))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in keep_one_per_group(frame).collect()} == {1, 3}
    assert {r.doc_id for r in keep_one_per_group(frame, 85).collect()} == {1, 2, 3}


def test_repeated_passages_equal_window_scan(docs):
    low, expected = {}, Counter()
    for i, t, _ in ROWS:
        words = WORD.findall(t or "")
        for k in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[k:k + 50])
            low[window] = min(low.get(window, i), i)
    for i, t, _ in ROWS:
        words = WORD.findall(t or "")
        cut = set()
        for k in range(len(words) - 49 if i is not None else 0):
            if low[tuple(words[k:k + 50])] < i:
                cut |= set(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words) if k not in cut)
        expected[i, len(words), len(cut), hashlib.sha256(left.encode()).hexdigest()] += 1
    assert Counter(map(tuple, removal_digests(docs).collect())) == expected
    kept = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert 2 not in kept and kept[4] == text(500, 60) and kept[6] is None


def test_quality_counts(docs):
    expected = Counter()
    for i, t, _ in ROWS:
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)),
                 len(lines) - len(set(lines)), len(again), failed] += 1
    assert Counter((r.row.doc_id, *r[1:]) for r in measure(docs, "doc_id").collect()) == expected
    assert quality_verdicts(docs).count() == len(ROWS)
    assert keep_good(docs).columns == docs.columns


def test_stock_lines_reject_only_documents_without_own_text(spark):
    stock = text(0, 80)
    rows = [(i, f"{stock}\n{text(1000 + 100 * i, 5 if i < 15 else 90)}", "a") for i in range(30)]
    copies = [(100 + i, f"{text(9000, 60)}\n{text(9100, 60)}", "a") for i in range(30)]
    verdicts = quality_verdicts(spark.createDataFrame(rows + copies, "doc_id long, text string, source string"))
    assert {r.doc_id for r in verdicts.where("not kept").collect()} == set(range(15))


@pytest.mark.parametrize("n_stock", [3, 10])
def test_several_stock_lines_and_one_own_line(spark, n_stock):
    stock = [text(100 * k, 20) for k in range(n_stock)]
    pages = [(i, "\n".join([*stock, text(5000 + 10 * i, 6)]), "a") for i in range(100)]
    # Made up: copies of one text, each with one word changed in one of its lines.
    edited = []
    for i in range(100):
        lines = [text(2000 + 100 * k, 20).split() for k in range(n_stock + 1)]
        lines[i % len(lines)][i // len(lines) % 20] = f"edit{i}"
        edited.append((1000 + i, "\n".join(map(" ".join, lines)), "a"))
    verdicts = quality_verdicts(spark.createDataFrame(pages + edited, "doc_id long, text string, source string"))
    assert {r.doc_id for r in verdicts.where("not kept").collect()} == set(range(100))


@pytest.mark.parametrize("n_own", [6, 12, 40])
def test_own_lines_may_begin_or_end_like_stock_lines(spark, n_own):
    stock = [text(100 * k, 40) for k in range(5)]
    start, end = " ".join(stock[0].split()[:4]), " ".join(stock[1].split()[-4:])
    # Made up: a page's only own line opens or closes with the words of a stock line.
    pages = [(i, "\n".join([*stock, f"{start} {text(5000 + 50 * i, n_own)}" if i % 2 else f"{text(5000 + 50 * i, n_own)} {end}"]), "a")
             for i in range(100)]
    verdicts = quality_verdicts(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert verdicts.where("not kept").count() == 100


def test_packing_places_every_word_once(docs):
    places = pack_documents(docs, capacity=200).collect()
    words = Counter()
    bins = {}
    for p in places:
        words[p.doc_id] += p.n_words
        if p.bin_id is not None:
            bins.setdefault(p.bin_id, []).append(p)
    expected = Counter()
    for i, t, _ in ROWS:
        expected[i] += len(WORD.findall(t or ""))
    assert words == expected
    for own in bins.values():
        at = 0
        for p in sorted(own, key=lambda p: p.position):
            assert p.position == at
            at += p.n_words
        assert at <= 200
        assert not {1, 2} <= {p.doc_id for p in own}


@pytest.mark.parametrize("n_sources", [1, 7])
def test_short_documents_fill_their_bins(spark, n_sources):
    docs = spark.createDataFrame([(i, f"word{i}", f"s{i % n_sources}") for i in range(6000)],
                                 "doc_id long, text string, source string")
    assert pack_documents(docs).select("bin_id").distinct().count() <= 6


def test_packing_takes_the_tightest_bin_without_conflict():
    # Made up: lengths, copies and clusters; one source, so places never run out.
    rng = np.random.default_rng(3)
    n = 400
    lengths = np.sort(rng.integers(1, 100, n))[::-1]
    copies, clusters = rng.integers(0, 300, n), [int(c) if c < 40 else None for c in rng.integers(0, 200, n)]
    found = _pack(pa.table({"doc_id": np.arange(n), "first_word": np.zeros(n, np.int64), "n_words": lengths,
                            "source": ["a"] * n, "copy": copies, "cluster": pa.array(clusters, pa.int64()),
                            "shard_key": np.arange(n), "shard": np.zeros(n, np.int64)}), 200).to_pylist()
    bins = {}
    for place in found:
        i, length = place["doc_id"], place["n_words"]
        fits = [200 - sum(lengths[j] for j in own) for own in bins.values()
                if sum(lengths[j] for j in own) + length <= 200
                and not any(copies[i] == copies[j] or clusters[i] is not None and clusters[i] == clusters[j] for j in own)]
        own = bins.setdefault(place["bin_id"], [])
        assert 200 - place["position"] == (min(fits) if fits else 200)
        own.append(i)


def test_packing_gives_no_source_more_than_its_share_of_a_bin():
    # Made up: ten pieces fill a bin; half of them are of one source, the others of five.
    n = 600
    sources = ["big" if i < n // 2 else f"s{i % 5}" for i in range(n)]
    found = _pack(pa.table({"doc_id": np.arange(n), "first_word": np.zeros(n, np.int64), "n_words": np.full(n, 20),
                            "source": sources, "copy": np.arange(n), "cluster": pa.nulls(n, pa.int64()),
                            "shard_key": np.arange(n), "shard": np.zeros(n, np.int64)}), 200).to_pylist()
    held = Counter((place["bin_id"], sources[place["doc_id"]]) for place in found)
    assert all(count <= (5 if source == "big" else 1) for (_, source), count in held.items())
    assert len({place["bin_id"] for place in found}) == 60


def test_packing_keeps_near_duplicates_apart(spark, tmp_path):
    # Made up: forty copies of one text, each with one word changed, and forty other texts.
    rows = [(i, f"{text(0, 99)} edit{i}" if i < 40 else text(1000 * i, 100), f"s{i}") for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    bins = Counter(p.bin_id for p in packed_documents(spark, str(tmp_path)).collect() if p.doc_id < 40)
    assert len(bins) == 40


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (near_duplicates, removal_digests, quality_verdicts, pack_documents, keep_good,
                keep_one_per_group, remove_repeats):
        assert job(empty).count() == 0
