"""Tokens of two tokenizers over the same text, aligned where both end.

The byte offsets at which a token of either side ends are shared cuts. They are found by divide
and conquer: from the middle of a range outwards the first end that bisection also finds on the
other side cuts it in two, and both halves are treated alike. A range without a shared end inside
is a group of tokens that belong together.

Neither tokenizer lets a token reach from a word over the space after it, so a text is made up of
runs, a word with the white space before it. A Python worker aligns each run once, many together
as one text. How often two ids
are linked in the whole corpus is counted by Spark: a few megabytes of documents send each of
their id pairs once and get back its total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored
from stratum.llm.tokenizer import ByteLetters, load, read_tokenizer
from stratum.llm.words import BLOCK, slices

RUNS_KEPT = 1 << 18
TEXT_KEPT = 64 << 20
TOGETHER = 1000        # runs aligned as one text
HELD = 1 << 17         # runs of texts that wait for their numbers
_SPACE = "▁"           # stands for a space in a vocabulary of pieces
_WORD_END = re.compile(r"\S ")
_FIRST = " a"          # a run of its own in front of others


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (first and last + 1 token of ``a``, the same of ``b``) between the ends that both
    arrays of ascending ends have. The last ends must be equal. All ranges are cut at once."""
    ranges, groups = np.array([[0, len(a), 0, len(b)]][:len(a)], np.int64).reshape(-1, 4), []
    while len(ranges):
        low, high = ranges[:, 0], ranges[:, 1] - 1   # the range's own end is no cut
        middle, at = (low + high) // 2, np.full((len(ranges), 2), -1)
        open_, step = np.arange(len(ranges)), 0
        while len(open_):
            for i in (middle[open_] + step, middle[open_] - step):
                inside = (i >= low[open_]) & (i < high[open_])
                i = np.where(inside, i, 0)
                j = np.searchsorted(b, a[i])
                hit = inside & (b[j] == a[i]) & (at[open_, 0] < 0)
                at[open_[hit]] = np.column_stack([i, j])[hit] + 1
            step += 1
            open_ = open_[(at[open_, 0] < 0) & ((middle[open_] + step < high[open_]) | (middle[open_] - step >= low[open_]))]
        cut = at[:, 0] >= 0
        groups.append(ranges[~cut])
        (a0, a1, b0, b1), (i, j) = ranges[cut].T, at[cut].T
        ranges = np.concatenate([np.column_stack([a0, i, b0, j]), np.column_stack([i, a1, j, b1])])
    found = np.concatenate([np.zeros((0, 4), np.int64), *groups])
    return found[np.argsort(found[:, 0])]


class Pair:
    """A byte-level tokenizer and one of pieces, which puts a space before a text and has no piece
    that goes on from a word over a space."""

    def __init__(self, letters: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a, self.b = load(letters), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        back = ByteLetters.bytes_by_letter()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(names)]
        if any(_SPACE in p.lstrip(_SPACE) for p in names):
            raise ValueError("the model of pieces has pieces that reach over the space after a word")
        cuts = " " if any("\n" in p for p in names) else r" \n"
        self.run = re.compile(rf"[{cuts}]\s*\S*(?:[^\S{cuts}]\s*\S*)*")

    def runs(self, text: str) -> Iterator[list[str]]:
        """The runs of a text that begins with a space, in blocks."""
        at = 0
        while at < len(text):
            cut = _WORD_END.search(text, at + BLOCK)
            end = cut.start() + 1 if cut else len(text)
            yield self.run.findall(text, at, end)
            at = end

    def encode(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids of both sides for a text that begins with a space, and where the tokens end in its
        bytes. None if they don't spell it."""
        a, b = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])
        sides = [[known[i] for i in ids] for known, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        if not b"".join(sides[0]) == b"".join(sides[1]) == text.encode():
            return None
        return np.array(a), np.array(b), *(np.cumsum(np.fromiter(map(len, side), np.int64)) for side in sides)


class Runs:
    """Runs of text by number, with what they hold: the groups as text, the numbers of tokens of
    both sides, of groups and of links, and the linked ids."""

    def __init__(self, pair: Pair):
        self.pair, self.number, self.held = pair, {}, 0
        self.groups: list[str | None] = []
        self.sizes = [np.zeros((0, 4), np.int64)]
        self.links = [np.zeros(0, np.int64)]
        self.names = [np.array([f"{i}{mark}" for i in range(max(len(pair.a_bytes), len(pair.b_bytes)))], object)
                      for mark in (",", "|", ";")]

    def learn(self, runs: list[str]) -> None:
        """Align runs, of which only the last may end in white space."""
        found = self.pair.encode(_FIRST + "".join(runs))
        if found is None and len(runs) > 1:
            self.learn(runs[:len(runs) // 2])
            self.learn(runs[len(runs) // 2:])
            return
        self.number.update(zip(runs, range(len(self.groups), len(self.groups) + len(runs))))
        self.held += sum(map(len, runs))
        if found is None:
            self.groups.append(None)
            self.sizes.append(np.zeros((1, 4), np.int64))
            return
        a, b, a_ends, b_ends = found
        ends = np.cumsum([len(_FIRST), *(len(r.encode()) for r in runs)])
        groups = shared_cuts(a_ends, b_ends)
        a0, a1, b0, b1 = groups.T
        # In the text of a group its tokens of A come before those of B.
        order = np.argsort(np.r_[np.repeat(2 * np.arange(len(groups)), a1 - a0), np.repeat(2 * np.arange(len(groups)) + 1, b1 - b0)],
                           kind="stable")
        words = np.r_[self.names[0][a], self.names[0][b]]
        words[a1 - 1], words[len(a) + b1 - 1] = self.names[1][a[a1 - 1]], self.names[2][b[b1 - 1]]
        words = words[order].tolist()
        # Between two neighbouring ends of either side lies one pair of tokens that overlap.
        either = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, either)] << 32 | b[np.searchsorted(b_ends, either)]
        upto = np.column_stack([np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, a_ends[a1 - 1], either)])
        self.sizes.append(np.diff(upto, axis=0))
        self.links.append(links[upto[0, 3]:])
        cuts = upto[:, 0] + upto[:, 1]
        self.groups += ["".join(words[i:j])[:-1] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The runs of each text; none if its tokens don't spell it."""
        found, held, n = [[np.zeros(0, np.int64)] for _ in texts], [], 0
        for i, text in enumerate(texts):
            for runs in self.pair.runs(" " + text) if text else ():
                held.append((i, runs))
                n += len(runs)
                if n > HELD:
                    self._number(held, found)
                    held, n = [], 0
        self._number(held, found)
        found = [np.concatenate(f) for f in found]
        return [f[:0] if None in map(self.groups.__getitem__, f.tolist()) else f for f in found]

    def _number(self, held: list[tuple[int, list[str]]], found: list[list[np.ndarray]]) -> None:
        new = [r for r in dict.fromkeys(r for _, runs in held for r in runs) if r not in self.number]
        open_ = [r for r in new if r[-1].isspace()]
        new = [r for r in new if not r[-1].isspace()] if open_ else new
        for at in range(0, len(new), TOGETHER):
            self.learn(new[at:at + TOGETHER])
        for run in open_:
            self.learn([run])
        for i, runs in held:
            found[i].append(np.fromiter(map(self.number.__getitem__, runs), np.int64, len(runs)))

    def used(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the runs with these numbers, and their links end to end."""
        self.sizes, self.links = [np.concatenate(self.sizes)], [np.concatenate(self.links)]
        sizes = self.sizes[0]
        first = np.cumsum(sizes[:, 3]) - sizes[:, 3]
        n = sizes[numbers, 3]
        return sizes[numbers], self.links[0][np.arange(n.sum()) + np.repeat(first[numbers] - np.cumsum(n) + n, n)]


_runs: dict[int, Runs] = {}

_SEEN = ("part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, runs binary, "
         "each binary, links binary, pairs array<long>, times array<long>")


def _align(letters: str, pieces: bytes):
    """A row for each document, and one for each part of a few megabytes with the id pairs that
    its runs link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, part = hash((letters, pieces)), TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            runs = _runs.get(key)
            if runs is None or len(runs.number) > RUNS_KEPT or runs.held > TEXT_KEPT:
                _runs.clear()
                runs = _runs[key] = Runs(runs.pair if runs else Pair(letters, pieces))
            docs = runs.numbers(batch.column("text").to_pylist())
            n = np.array([len(d) for d in docs])
            used, local = np.unique(np.concatenate(docs), return_inverse=True)
            sizes, links = runs.used(used)
            each = sizes[:, 3].astype(np.int32)
            pairs, number = np.unique(links, return_inverse=True)
            times = np.bincount(number, np.repeat(np.bincount(local, minlength=len(used)), each), len(pairs)).astype(np.int64)
            cuts = np.r_[0, np.cumsum(n)]
            own = [local[a:b].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
            sums = np.array([sizes[x].sum(0) for x in own])
            texts = [sha256(";".join([runs.groups[i] for i in d]).encode()).hexdigest() if len(d) else "" for d in docs]
            yield pa.record_batch(
                [pa.array([part] * (len(docs) + 1), pa.int64()), pa.concat_arrays([batch.column("doc_id"), pa.nulls(1, pa.int64())]),
                 *(pa.array([*c, None], pa.int64()) for c in sums.T), pa.array([*texts, None]),
                 pa.array([*(x.tobytes() for x in own), None], pa.binary()),
                 *(pa.array([None] * len(docs) + [x.tobytes()], pa.binary()) for x in (each, number.astype(np.int32))),
                 *(pa.array([None] * len(docs) + [x], pa.list_(pa.int64())) for x in (pairs, times))],
                [c.split()[0] for c in _SEEN.split(", ")])
            part += 1
    return run


def _sum_up(seen: pa.Table, totals: pa.Table) -> pa.Table:
    """Of each document in a part the sums over its links."""
    docs = seen.filter(pc.is_null(seen.column("pairs")))
    whole = seen.filter(pc.is_valid(seen.column("pairs")))
    each, links = (np.frombuffer(whole.column(c)[0].as_py(), np.int32) for c in ("each", "links"))
    of_pair = np.zeros((totals.num_rows, 2), np.int64)
    of_pair[totals.column("number").to_numpy()] = np.column_stack(
        [totals.column("best").to_numpy(), totals.column("total").to_numpy()])
    sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(of_pair[links], axis=0)])
    after = np.cumsum(each)
    of_run = sums[after] - sums[after - each]
    found = np.array([of_run[np.frombuffer(r, np.int32)].sum(0) for r in docs.column("runs").to_pylist()], np.int64).reshape(-1, 2)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table([*(docs.column(c) for c in names), pa.array(found[:, 0]), pa.array(found[:, 1]), docs.column("groups_sha256")],
                    [*names, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, letters: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizer files align in each row of ``docs`` (doc_id, text; other
    columns are ignored): ``letters`` is a byte-level BPE, A, and ``pieces`` a model of pieces, B.

    Both read a space and the text. Returns doc_id, n_a and n_b (tokens), n_groups (between
    shared cuts), n_links (pairs of tokens whose bytes overlap), n_best (links that are the
    corpus's most frequent ones of their B id, ties included), count_sum (over the links, how
    often their ids are linked in the corpus) and groups_sha256 of the groups written as
    ``a1,a2|b1;a3|b2,b3``. NULL and empty texts, and those that the tokens don't spell byte for
    byte, have no tokens and an empty string there. Special strings in a text are plain text.
    """
    with open(pieces, "rb") as file:
        align = _align(read_tokenizer(letters), file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = stored(texts.mapInArrow(align, _SEEN), "aligned")
    pairs = (seen.where("pairs IS NOT NULL").select("part", F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "pair"))
             .select("part", "number", "pair.pairs", "pair.times"))
    totals = (pairs.groupBy("pairs").agg(F.sum("times").alias("total"))
              .withColumn("b", F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pairs", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    answers = pairs.join(totals, "pairs").select(F.col("part").alias("to"), "number", "total", "best")
    return seen.groupBy("part").cogroup(answers.groupBy("to")).applyInArrow(
        _sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def token_groups(text: str, pair: Pair) -> list[tuple[list[int], list[int]]]:
    """The groups of one text as ids of both sides."""
    found = pair.encode(" " + text) if text else None
    if found is None:
        return []
    a, b, *ends = found
    return [(a[i:k].tolist(), b[j:m].tolist()) for i, k, j, m in shared_cuts(*ends)]
