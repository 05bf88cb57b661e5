"""SimHash groups against all pairs, on rows made up for the tests."""

import random
import re

import xxhash

from stratum.llm import bk_tree


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """The smallest member of each value's group, by comparing all pairs."""
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_fingerprints_of_whole_texts(monkeypatch):
    texts = [None, "", " \n", "One", "two Words", "A b c", "É é　x\x1cy Z z", "word " * 500 + "end"]
    assert [bk_tree.fingerprint(t) for t in texts] == [plain(t) for t in texts]
    monkeypatch.setattr(bk_tree, "BLOCK", 7)
    assert [bk_tree.fingerprint(t) for t in texts] == [plain(t) for t in texts]


def test_tree_finds_all_within_the_radius():
    rng = random.Random(2)
    values = list({rng.getrandbits(12) for _ in range(400)})
    tree = bk_tree.Tree()
    for v in values:
        tree.add(v)
    for v in rng.sample(values, 50):
        for radius in (0, 1, 3):
            assert sorted(tree.near(v, radius)) == sorted(x for x in values if (x ^ v).bit_count() <= radius)


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(4)
    near = {5 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)}
    values = sorted(near | {rng.getrandbits(64) for _ in range(50)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "bits long")
    held = bk_tree.buckets(prints, 2, crowded=10).collect()
    by_key = {}
    for r in held:
        by_key.setdefault((r["mask"], r["mask"] & r["bits"]), set()).add(r["bits"])
    assert len({r["mask"] for r in held}) > 3
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert any({a, b} <= group for group in by_key.values())


def test_groups_of_documents(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "Only", "only"]
    for _ in range(12):
        text = rng.choices(words, k=120)
        texts += [" ".join(text), " ".join(text).upper(), " ".join([*text[:-1], "other"]), " ".join(text[1:])]
    docs = spark.createDataFrame([(t, i if i != 7 else None, 0) for i, t in enumerate(texts)], "text string, doc_id int, bits int")
    prints = [plain(t) for t in texts]
    low = groups(sorted(set(prints)), 2)
    first = {}
    for i, p in enumerate(prints):
        if i != 7:
            first.setdefault(low[p], i)
    want = [(i if i != 7 else None, f"{p:016x}", first.get(low[p])) for i, p in enumerate(prints)]
    found = [tuple(r) for r in bk_tree.close_fingerprints(docs).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert len(set(first.values())) < len(set(prints))
    assert bk_tree.close_fingerprints(docs.limit(0)).count() == 0
