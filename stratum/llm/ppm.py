"""Prediction by partial matching over the bytes of texts.

A text is read as its lower-cased words with one space after each, then END. The context of a
symbol is the ORDER symbols before it, whatever words they belong to; before a text stand line
feeds and a space. A symbol not seen after the longest known context is escaped to the next
shorter one, in which the symbols already ruled out no longer count.

A gram is a context and the symbol after it in one number, with the latest symbol of the
context in the highest bits and the symbol after it in the lowest. So grams whose contexts end
alike are neighbours in order, and hold all that is known of their longer contexts.
"""

from __future__ import annotations

import numpy as np

from stratum.llm.words import BLOCK, SPACES

ORDER = 5
SHORT = 2                   # contexts up to this length are few, whatever the corpus
SPACE, START, END = 32, 10, 256
_BITS = np.uint64(9)        # of a symbol
_NEXT = np.uint64(511)
_LOWER = np.arange(256, dtype=np.uint16)
_LOWER[65:91] += 32


def spell(data: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbols of all texts, where each text begins among them, and where each word and then
    each text's END does."""
    ahead = np.r_[0, np.cumsum(end - begin + 1)]
    rows = np.arange(len(first) - 1)
    texts = ahead[first[:-1]] + (ORDER + 1) * rows
    words = ahead[:-1] + (ORDER + 1) * np.repeat(rows, np.diff(first)) + ORDER
    ends = ahead[first[1:]] + (ORDER + 1) * rows + ORDER
    symbols = np.zeros(ahead[-1] + (ORDER + 1) * len(rows), np.uint16)
    inside = np.ones(len(symbols), bool)
    for place, symbol in [(texts + i, START) for i in range(ORDER - 1)] + [
            (texts + ORDER - 1, SPACE), (words + end - begin, SPACE), (ends, END)]:
        symbols[place] = symbol
        inside[place] = False
    symbols[inside] = _LOWER[data[~SPACES[data]]]
    return symbols, texts, np.r_[words, ends]


def grams(symbols: np.ndarray, low: int, high: int) -> np.ndarray:
    """Grams of the symbols from ``low``, which is at least ORDER, to ``high``."""
    out = symbols[low:high].astype(np.uint64)
    for back in range(1, ORDER + 1):
        out |= symbols[low - back:high - back].astype(np.uint64) << (_BITS * np.uint64(ORDER + 1 - back))
    return out


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def count_grams(symbols: np.ndarray, texts: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All grams of the texts, and how often each is in those to learn from."""
    use = np.repeat(np.where(learn, 1, 0).astype(np.int8), np.diff(np.r_[texts, len(symbols)]))
    for i in range(ORDER):
        use[texts + i] = -1
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low in range(ORDER, len(symbols), BLOCK):
        found, of = grams(symbols, low, min(low + BLOCK, len(symbols))), use[low:low + BLOCK]
        for kind in (0, 1):
            some, often = np.unique(found[of == kind], return_counts=True)
            keys.append(some)
            counts.append(often * kind)
    return sum_by_key(np.concatenate(keys), np.concatenate(counts))


def shortened(keys: np.ndarray, length: int, order: int = ORDER) -> np.ndarray:
    """Grams with only the last ``length`` symbols of their contexts of ``order``."""
    return ((keys >> (_BITS * np.uint64(order + 1 - length))) << _BITS) | (keys & _NEXT)


class Level:
    """Of grams at one context length: the log10 chance gathered from all shorter contexts, how
    often the symbol followed this one, and how many symbols and different ones did."""

    def __init__(self, log: np.ndarray, count: np.ndarray, total: np.ndarray, kinds: np.ndarray):
        self.log, self.count, self.total, self.kinds = log, count, total, kinds

    def take(self, at: np.ndarray) -> Level:
        return Level(self.log[at], self.count[at], self.total[at], self.kinds[at])

    def log10(self, ruled_out: np.ndarray | float = 0.0, kinds: np.ndarray | float = 0.0) -> np.ndarray:
        """log10 chance with this context's share: of the symbol, or of an escape from it. Of its
        symbols so many kinds, with so many occurrences, are ruled out by a longer context."""
        left = self.kinds - kinds
        share = np.where(self.count > 0, self.count, left) / np.maximum(self.total - ruled_out + left, 1)
        return self.log + np.log10(np.where(left > 0, share, 1))


def climb(keys: np.ndarray, counts: np.ndarray, lengths: range, order: int, below: Level | None = None) -> Level:
    """The level of the last of ``lengths`` for grams with contexts of ``order``, which must hold
    all grams whose contexts end like theirs in the first of ``lengths``."""
    for length in lengths:
        entry, one, back = np.unique(shortened(keys, length, order), return_index=True, return_inverse=True)
        count = np.bincount(back, counts, len(entry))
        context = entry >> _BITS
        new = np.r_[True, context[1:] != context[:-1]][:len(entry)]
        first, each = np.flatnonzero(new), np.cumsum(new) - 1
        sums = lambda x: (np.add.reduceat(x, first) if len(first) else x)[each][back]
        total, kinds, seen = sums(count), sums((count > 0).astype(float)), count[back] > 0
        if below is None:
            log = -np.log10(np.maximum(END + 1 - kinds, 1))
        else:
            log = below.log10(sums(np.where(count > 0, below.count[one], 0.0)), kinds)
        below = Level(np.where(seen, 0.0, log), count[back], total, kinds)
    return below


class ShortContexts:
    """What follows contexts of up to SHORT symbols in the whole corpus."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, counts = sum_by_key(keys, counts)
        self.level = climb(self.keys, counts, range(SHORT + 1), SHORT)

    def log10(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 chance of the symbol of each gram after its context. The grams are all those of
        the corpus, with their counts, whose contexts end in the same SHORT + 1 symbols."""
        below = self.level.take(np.searchsorted(self.keys, shortened(keys, SHORT)))
        return climb(keys, counts, range(SHORT + 1, ORDER + 1), ORDER, below).log10()
