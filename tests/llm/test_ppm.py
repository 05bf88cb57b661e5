import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from stratum.llm.ppm import ORDER, SHORT, ShortContexts, count_grams, grams, shortened, spell
from stratum.llm.words import utf8, word_spans


def symbols_of(text):
    return [10] * (ORDER - 1) + [32] + [s for w in text.split() for s in (*w.encode(), 32)] + [256]


def brute(texts):
    """Nested dictionaries of what followed each context, over the spaces between words."""
    follow = defaultdict(Counter)
    for text in texts:
        s = symbols_of(text)
        for i in range(ORDER, len(s)):
            for k in range(ORDER + 1):
                follow[tuple(s[i - k:i])][s[i]] += 1
    return follow


def chance(follow, before, symbol):
    out, gone = 1.0, set()
    for k in range(ORDER, -1, -1):
        seen = follow.get(tuple(before[len(before) - k:]))
        if seen is None:
            continue
        open_ = {s: c for s, c in seen.items() if s not in gone}
        gone = set(seen)
        if open_:
            total = sum(open_.values()) + len(open_)
            if symbol in open_:
                return out * open_[symbol] / total
            out *= len(open_) / total
    return out / (257 - len(gone))


def spelled(texts):
    column = pa.array(texts)
    _, first, begin, end = word_spans(column)
    return spell(utf8(column)[0], first, begin, end)


def scored(keys, counts):
    return ShortContexts(shortened(keys, SHORT), counts).log10(keys, counts)


def test_texts_score_as_by_nested_dictionaries():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["an", "the", "ré", "o", "st"]) for _ in range(rng.randint(1, 5)))
    known = [" ".join(word() for _ in range(rng.randint(0, 12))) for _ in range(40)]
    asked = [" ".join(word() for _ in range(9)) for _ in range(20)] + ["zzz anx", "日本", ""]
    symbols, texts, tokens = spelled(known + asked)
    keys, counts = count_grams(symbols, texts, np.arange(len(texts)) < len(known))
    logs, follow = scored(keys, counts), brute(known)
    for text, at in zip(known + asked, texts):
        s = symbols_of(text)
        assert symbols[at:at + len(s)].tolist() == s
        found = logs[np.searchsorted(keys, grams(symbols, at + ORDER, at + len(s)))]
        want = [math.log10(chance(follow, s[:i], s[i])) for i in range(ORDER, len(s))]
        assert np.allclose(found, want, atol=1e-9), text
    assert len(tokens) == sum(len(t.split()) + 1 for t in known + asked)


def test_chances_after_a_context_sum_to_one():
    keys, counts = count_grams(*spelled(["the then an", "an the", "then the an the"])[:2], np.ones(3, bool))
    for before in (b" then", b"e the", b"n thx", b"qqqqq", b"xthe "):
        context = sum(s << 9 * (i + 1) for i, s in enumerate(before))
        every = np.arange(257, dtype=np.uint64) | np.uint64(context)
        all_, back = np.unique(np.r_[keys, every], return_inverse=True)
        logs = scored(all_, np.bincount(back, np.r_[counts, np.zeros(257, int)]))
        assert abs((10 ** logs[np.searchsorted(all_, every)]).sum() - 1) < 1e-9


def test_nothing_learned_makes_all_symbols_equal():
    keys, counts = count_grams(*spelled(["ab"])[:2], np.zeros(1, bool))
    assert len(keys) == 4 and np.allclose(scored(keys, counts), -math.log10(257))
