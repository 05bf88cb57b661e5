import random
import re

import pytest

from stratum.llm.components import components
from stratum.llm.ngram_join import keep_one_of_each, similar_groups


def brute(rows, threshold=75):
    """(size, smallest id reachable) of each document by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[root(i)] = min(low.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), low[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_corpus(seed, families=6, copies=12):
    """Families of edited copies, a passage that many texts share, short, blank and NULL texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("qrstuv")
    passage, texts = [word() for _ in range(30)], [None, "", " \n\t", "One two", "one  TWO", "é É"]
    for _ in range(families):
        base = [word() for _ in range(rng.choice([6, 40, 90]))]
        for _ in range(copies):
            own = base.copy()
            for _ in range(rng.choice([0, 1, 2, 4])):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [" ".join([word() for _ in range(12)] + passage + [word() for _ in range(k)]) for k in range(20)]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(t, d, -1, "x") for d, t in rows], "text string, doc_id long, size long, set_id string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == brute(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text, 1), (3, text.upper(), 2), (3, text, 3), (7, "other", 4), (8, None, 5), (None, text, 6)],
                                 "doc_id int, text string, kept int")
    found = keep_one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in found.collect()) == [0, 3, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).count() == 0


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 31: 30, 32: 30}
