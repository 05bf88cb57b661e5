"""Token alignment against a walk over both token lists, on texts made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from stratum.llm import alignment
from stratum.llm.tokenizer import read_tokenizer, tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")
FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "a ", " a  b", "don't\r\nstop\n\n now\t!", "x<|endoftext|></s>y", "a▁b", "\x00 \x1c\x85a", "日本 語。é é ﬁ",
         "unhappily, 12345 ½ tokenizers", "same text", "same text", "\n", "<0x41> 😀😀", "abc" * 700, "the cat sat\n" * 300]


@pytest.fixture(scope="module")
def pair():
    with open(tokenizer_file(FILES[1]), "rb") as file:
        return alignment.Pair(read_tokenizer(tokenizer_file(FILES[0])), file.read())


def walk(pair, text):
    """Groups and linked ids of a text, token by token over the whole text."""
    a, b, *ends = [x.tolist() for x in (text and pair.encode(" " + text)) or []] or [[], []]
    groups, links, i, j = [([], [])], [], 0, 0
    while ends and i < len(a):
        links.append((a[i], b[j]))
        x, y = ends[0][i], ends[1][j]
        if x <= y:
            groups[-1][0].append(a[i])
            i += 1
        if y <= x:
            groups[-1][1].append(b[j])
            j += 1
        if x == y:
            groups.append(([], []))
    return groups[:-1], links


def test_cuts_are_all_shared_ends():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(1, 40)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        groups = alignment.shared_cuts(np.array(a), np.array(b)).tolist()
        assert [a[g[1] - 1] for g in groups] == [b[g[3] - 1] for g in groups] == sorted(set(a) & set(b))
        assert [g[0] for g in groups] == [0, *(g[1] for g in groups[:-1])]


def test_alignment_and_corpus_counts(spark, pair):
    docs = spark.createDataFrame([(t, i, "n", 0) for i, t in enumerate(TEXTS)], "text string, doc_id int, part string, pairs int")
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs, *map(tokenizer_file, FILES)).collect()}
    each = [walk(pair, t or "") for t in TEXTS]
    counts = Counter(link for _, links in each for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, (groups, links) in enumerate(each):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            sha256(text.encode()).hexdigest() if groups else ""), TEXTS[i]
        assert alignment.token_groups(TEXTS[i] or "", pair) == groups
    assert found[7]["n_a"] == 0 < found[8]["n_a"]


def test_long_texts_are_read_in_blocks(pair, monkeypatch):
    text = " ".join(random.Random(1).choices(["word", "a\n b", "", "x,", "\n"], k=3000))
    runs = alignment.Runs(pair)
    whole = runs.numbers([text])[0].tolist()
    monkeypatch.setattr(alignment, "BLOCK", 50)
    monkeypatch.setattr(alignment, "HELD", 9)
    assert runs.numbers([text])[0].tolist() == whole


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, *map(tokenizer_file, FILES)).count() == 0
