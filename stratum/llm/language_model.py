"""Log probabilities of texts under a byte-context model learned from the corpus, beside a
word-frequency baseline.

The chance of a word is the mean of two: that of its bytes after the bytes before, by prediction
by partial matching, and the word's share of the corpus, which stands for a context of unlimited
length. A text also adapts the model as it goes: words that it used before become likelier.

Documents are dealt into buckets of a few megabytes. A bucket sends each of its words once,
with its count, to the fragment of that word; the fragment adds the counts up and answers
every bucket that asked. So the vocabulary can grow with the corpus without ever being in
one place, and a frequent word costs one entry for each bucket. Byte contexts with the byte
after them go the same way, to the fragment of the last bytes of the context, which answers
with log probabilities. Only what follows the shortest contexts is known to all fragments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.ppm import ORDER, SHORT, ShortContexts, count_grams, grams, shortened, spell, sum_by_key
from stratum.llm.storage import stored
from stratum.llm.words import BLOCK, mix, slices, utf8, word_spans

BUCKET = 8 << 20        # bytes of text in a bucket, on average
SHORT_PARTS = 64
#: Numbers of words after which a text's own words weigh as much as the corpus. All are tried,
#: and count as equally likely.
OWN = (100.0, 1_000.0, 10_000.0, 1_000_000.0)
_END_WORD = np.uint64(0)  # stands for the end of a text among the word hashes
_COUNTS = "place int, bucket int, keys binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as their differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(_unpack(raw, np.uint64), dtype=np.uint64)


def _rows(place: np.ndarray, bucket: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """One row for each place, keys in order."""
    order = np.lexsort((keys, place))
    place, keys, counts = place[order], keys[order], counts[order]
    cuts = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1, len(place)] if len(place) else [0]
    return [(int(place[a]), bucket, _pack_keys(keys[a:b]), _pack(counts[a:b].astype(np.int64)))
            for a, b in zip(cuts[:-1], cuts[1:])]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                    ["place", "bucket", "keys", "counts"])


def _read(table: pa.Table, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.zeros(0, np.uint64), *map(_unpack_keys, table.column("keys").to_pylist())]),
            np.concatenate([np.zeros(0, kind), *(_unpack(raw, kind) for raw in table.column("counts").to_pylist())]))


def _vocabulary(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Of a bucket: distinct words, their numbers by occurrence, row starts, and the symbols of
    the texts with the places of texts and tokens among them."""
    column = table.column("text").combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    hashes, first, begin, end = word_spans(column)
    words, number = np.unique(hashes, return_inverse=True)
    return words, number, first, *spell(utf8(column)[0], first, begin, end)


def _fragment(keys: np.ndarray, fragments: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int64)


def _gather(fragments: int):
    """Counts of a bucket's words and grams in the texts to learn from (0 for others) by fragment:
    words first, then grams, and at negative places the grams of short contexts."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        learn = table.column("learn").to_numpy()
        words, number, first, symbols, texts, _ = _vocabulary(table)
        counts = np.bincount(number[np.repeat(learn, np.diff(first))], minlength=len(words))
        rows = _rows(np.r_[_fragment(words, fragments), 0], bucket, np.r_[words, _END_WORD], np.r_[counts, learn.sum()])
        keys, counts = count_grams(symbols, texts, learn)
        last = mix(shortened(keys, SHORT + 1) >> np.uint64(9))
        rows += _rows(fragments + _fragment(last, fragments), bucket, keys, counts)
        keys, counts = sum_by_key(shortened(keys, SHORT), counts)
        rows += _rows(-1 - (keys % np.uint64(SHORT_PARTS)).astype(np.int64), bucket, keys, counts)
        return _table(rows)
    return run


def _answer(fragments: int, short: ShortContexts):
    """To each bucket the totals of the words it asked a fragment for, at place 0, or the log10
    chances of its grams, at place 1. A row for bucket -1 holds the numbers of distinct words and
    of all occurrences."""
    def run(table: pa.Table) -> pa.Table:
        keys, found = sum_by_key(*_read(table))
        place, rows = int(table.column("place")[0].as_py() >= fragments), []
        if place:
            found = short.log10(keys, found).astype(np.float32)
        else:
            rows.append((0, -1, b"", _pack(np.array([(found > 0).sum(), found.sum()]))))
        for bucket, own in zip(table.column("bucket").to_pylist(), table.column("keys").to_pylist()):
            rows.append((place, bucket, own, _pack(found[np.searchsorted(keys, _unpack_keys(own))])))
        return _table(rows)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    keys, counts = sum_by_key(*_read(table))
    return _table([(0, 0, _pack_keys(keys), _pack(counts))])


def adapted(rows: np.ndarray, words: np.ndarray, prior: np.ndarray, n: int) -> np.ndarray:
    """log10 probability of texts whose own words so far are the longest context.

    A text of k words so far repeats one of them with chance k / (k + own), each in proportion
    to its count, and escapes to ``prior``, the corpus probability after the words before,
    otherwise. ``rows``, ``words`` and ``prior`` hold a text, word and probability for each
    token, with the tokens of a text in order.
    """
    both = rows * (words.max(initial=0) + 1) + words
    order = np.argsort(both, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(both[order]) != 0][:len(both)])
    before = np.zeros(len(both))
    before[order] = np.arange(len(both)) - np.repeat(first, np.diff(np.r_[first, len(both)]))
    length = np.bincount(rows, minlength=n)
    each = [np.bincount(rows, np.log(before + own * prior), n) - _log_rising(np.full(n, own), length) for own in OWN]
    return (np.logaddexp.reduce(each, axis=0) - np.log(len(OWN))) / np.log(10)


def _log_rising(x: np.ndarray, k: np.ndarray) -> np.ndarray:
    """log of x (x + 1) ... (x + k - 1)."""
    return _log_gamma(x + k) - _log_gamma(x)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0, by Stirling's series above 8."""
    low = np.zeros(len(x))
    y = x.astype(float)
    for _ in range(8):
        small = y < 8
        low[small] += np.log(y[small])
        y = y + small
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - low


def _spelled(symbols: np.ndarray, texts: np.ndarray, tokens: np.ndarray, keys: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """log10 probability of each token after the symbols before it, from those of the grams."""
    each = np.zeros(len(symbols))
    for low in range(ORDER, len(symbols), BLOCK):
        asked = grams(symbols, low, min(low + BLOCK, len(symbols)))
        each[low:low + BLOCK] = logs[np.minimum(np.searchsorted(keys, asked), len(keys) - 1)]
    for i in range(ORDER):
        each[texts + i] = 0
    order, out = np.argsort(tokens), np.zeros(len(tokens))
    out[order] = np.add.reduceat(each, tokens[order])
    return out


def _score(train: int):
    """Scores of a bucket's texts, about a megabyte at a time, from the totals it got back."""
    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        place = totals.column("place").to_numpy()
        answers = []
        for which, kind in ((0, np.int64), (1, np.float32)):
            keys, found = _read(totals.filter(pa.array(place == which)), kind)
            order = np.argsort(keys)
            answers += [keys[order], found[order]]
        parts = [_score_texts(part, train, *answers) for part in slices(docs.to_batches(), limit=BLOCK)]
        return pa.concat_tables(parts) if parts else pa.table([pa.array([], k) for k in kinds], names)

    def _score_texts(docs: pa.RecordBatch, train: int, words_known: np.ndarray, counts: np.ndarray,
                     keys: np.ndarray, chances: np.ndarray) -> pa.Table:
        words, number, first, *spelled = _vocabulary(pa.Table.from_batches([docs]))
        count = counts[np.searchsorted(words_known, np.r_[words, _END_WORD])]
        logs = np.log10(count + 1.0)
        ends = np.arange(docs.num_rows)
        rows, number = np.r_[np.repeat(ends, np.diff(first)), ends], np.r_[number, np.full(len(ends), len(words))]
        # The whole word is the longest context of all; its counts are spread over the fragments.
        prior = (10.0 ** _spelled(*spelled, keys, chances) + count[number] / max(train, 1)) / 2
        return pa.table([
            docs.column("doc_id"), pa.array(np.diff(first) + 1),
            pa.array(np.bincount(rows, count[number] > 0, len(ends)).astype(np.int64)),
            pa.array(np.bincount(rows, logs[number], len(ends))),
            pa.array(adapted(rows, number, np.maximum(prior, 1e-300), len(ends)))], names)
    names = ["doc_id", "n_tokens", "n_known", "logs", "score"]
    kinds = [pa.int64()] * 3 + [pa.float64()] * 2
    return run


def score_texts(docs: DataFrame, learn: str = "true") -> DataFrame:
    """Score every text of ``docs`` (doc_id, text; other columns are ignored except in ``learn``,
    an SQL condition for the rows to learn from).

    Tokens are the lower-cased words and one end for each text. Returns doc_id, n_tokens,
    n_known (tokens seen in the texts learned from), train_tokens, base_score (log10 probability
    by word frequency with one added to each count) and score (log10 probability by the byte
    contexts, which reach over the words before). A NULL or empty text is its end alone. With nothing to learn from all bytes are
    equally likely. Repeated rows are scored, and learned from, each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = max(1, -(-size // BUCKET))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int"))
    counts = stored(rows.groupBy("bucket").applyInArrow(_gather(buckets), _COUNTS), "word-counts")
    parts = counts.where("place < 0").groupBy("place").applyInArrow(_add_up, _COUNTS).toArrow()
    answer = _answer(buckets, ShortContexts(*_read(parts)))
    totals = stored(counts.where("place >= 0").groupBy("place").applyInArrow(answer, _COUNTS), "word-totals")
    sums = [_unpack(r["counts"], np.int64) for r in totals.where("bucket = -1").select("counts").toLocalIterator()]
    distinct, train = (int(x) for x in np.sum(sums, axis=0)) if sums else (0, 0)
    scored = (rows.groupBy("bucket").cogroup(totals.where("bucket >= 0").groupBy("bucket"))
              .applyInArrow(_score(train), "doc_id long, n_tokens long, n_known long, logs double, score double"))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(train + distinct + 1)))).alias("base_score"), "score")
