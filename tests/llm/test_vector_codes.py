"""Vector codes against plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from gridlens.llm.integer_products import exact_products
from gridlens.llm.vector_codes import compress_vectors


@pytest.mark.parametrize("size", [3, 10**4, 2**27, 2**29])
def test_products_equal_python_integers(size):
    pick = random.Random(size)
    a = [[pick.randint(-size, size) for _ in range(11)] for _ in range(9)] + [[size] * 11, [-size] * 11]
    b = [[pick.randint(-size, size) for _ in range(5)] for _ in range(11)]
    got = exact_products(np.array(a), np.array(b))
    assert got.tolist() == [[sum(x * y for x, y in zip(row, col)) for col in zip(*b)] for row in a]


def plain(rows):
    """(codes, codebooks) by the same rules, one vector at a time."""
    known = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(known[0][1]) // 8
    books = [[v[p * width:(p + 1) * width] for _, v in known[:16]] for p in range(8)]

    def nearest(part, p):
        far = [sum((x - y) ** 2 for x, y in zip(part, entry)) for entry in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(6):
        for p in range(8):
            members = {}
            for _, v in known:
                part = v[p * width:(p + 1) * width]
                members.setdefault(nearest(part, p)[0], []).append(part)
            for entry, parts in members.items():
                books[p][entry] = [sum(c) // len(parts) for c in zip(*parts)]
    codes = {}
    for i, v in known:
        found = [nearest(v[p * width:(p + 1) * width], p) for p in range(8)]
        codes[i] = "".join(f"{e:02x}" for e, _ in found), sum(d for _, d in found)
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def test_codes_equal_a_plain_search(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(300, 24)).astype(np.float32)
    vectors[50:90] = vectors[7]  # ties
    vectors[120] = -3000.5
    rows = [(i * 3, v.tolist(), None if i % 3 == 0 else i % 5, "x") for i, v in enumerate(vectors)]
    odd = [(1, None, 1, ""), (2, [float("nan")] * 24, 1, ""), (4, [float("inf")] + [0.0] * 23, 1, ""),
           (5, [None] + [0.0] * 23, 1, ""), (None, [0.0] * 24, 1, "")]
    got = compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    codes, digest = plain([(i, v) for i, v, _, _ in rows])
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(rows)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {i: label for i, _, label, _ in rows}
    sums = {}
    for i, label in labels.items():
        sums[label] = sums.get(label, 0) + codes[i][1]
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)


def test_few_and_no_vectors(spark):
    one = compress_vectors(spark.createDataFrame([(7, [0.5] * 8, None, "")], SCHEMA)).collect()
    assert [(r.code, r.error, r.label_error) for r in one] == [("00" * 8, 0, 0)]
    none = compress_vectors(spark.createDataFrame([(7, None, None, "")], SCHEMA))
    assert none.count() == 0 and none.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


@pytest.mark.parametrize("other", [[0.0] * 9, [0.0] * 16, [1e9] * 8, []])
def test_vectors_that_cannot_be_compared_raise_an_error(spark, other):
    rows = [(1, [0.0] * 8, 1, ""), (2, other, 1, "")]
    with pytest.raises(Exception, match="vectors must have one length|components must not exceed"):
        compress_vectors(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
