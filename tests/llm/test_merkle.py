"""Hash trees and proofs against a plain recursion, on rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stratum.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root(nodes):
    return nodes[0] if len(nodes) == 1 else root([digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)])


def leaf(r):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 9])
def test_sweeps_of_a_block(n):
    leaves = [digest(str(i)) for i in range(n)]
    levels = merkle.sweep_up(leaves, (n - 1).bit_length())
    assert levels[-1] == [root(leaves)]
    for node, proof in zip(leaves, merkle.sweep_down(levels)):
        for before, after in proof:
            node = digest(before, node, after)
        assert node == root(leaves)


def test_manifest_over_several_blocks(spark):
    # Trees of 1, 2, 25 and 64 rows, in blocks of 4.
    rows = [(i, lang, "é" * (i % 3) or None) for lang, n in ((None, 2), ("", 1), ("a", 64), ("é", 21)) for i in range(n)]
    rows += [(None, "é", "x"), (None, "é", "y"), (3, "é", "same"), (3, "é", "same")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id int, lang string, text string, tree string").repartition(3)
    columns = [F.col(c) for c in ("doc_id", "lang", "text")]
    found = merkle.manifest(docs, "lang", ["doc_id"], merkle.row_digest(columns), keep=["doc_id", "lang", "text", "tree"], step=2)
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((tuple(r)[:3] for r in found), key=repr) == sorted(rows, key=repr)
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    roots = {lang: root([leaf(r) for r in sorted(members, key=order)]) for lang, members in trees.items()}
    whole = root([roots[k] for k in (None, "", "a", "é")])
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf(tuple(r)[:3]), roots[r["lang"]], whole, whole)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert merkle.manifest(docs, "lang", ["doc_id"], merkle.row_digest([F.col("doc_id")]), keep=["doc_id"]).count() == 0
