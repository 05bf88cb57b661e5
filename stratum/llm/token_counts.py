"""Token counts of a byte-level BPE without building the tokens.

Most pieces of text are whole vocabulary entries. Which entries the merges really reach when
the entry stands alone is proved beforehand by encoding each of them; a matching piece then
counts as one token, and only the rest goes through the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tokenizer import MARKS, WORDS_KEPT, ByteLetters, load, read_tokenizer
from stratum.llm.words import slices, utf8

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs between which the tokenizer always cuts: a word with the space before it, or white space.
_RUNS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: The tokenizer's own cuts within a run, for Latin text.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_LATIN = re.compile(r"[\x00-\u024f]*")


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    tokenizer = load(definition)
    added = {t["content"] for t in json.loads(definition)["added_tokens"]}
    ids = [i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in added]
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, i, e in zip(texts, ids, found) if e.ids == [i])


class Counter(dict):
    """Tokens of a run of text, looked up or counted on first sight."""

    def __init__(self, definition: str, whole: frozenset[str]):
        import regex
        super().__init__()
        self.tokenizer, self.whole = load(definition), whole
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.pieces = regex.compile(_PIECES)

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, run: str) -> int:
        stem = run.rstrip(MARKS)
        if run in self.whole:
            n = 1
        elif stem != run and stem[-1:].isalpha():
            n = self[stem] + self[run[len(stem):]]
        elif run.strip(" ").isalpha():
            n = len(self.tokenizer.model.tokenize(ByteLetters.spell(run)))
        elif _LATIN.fullmatch(run):
            n = sum(1 if p in self.whole else self.merged(p) for p in self.pieces.findall(run))
        else:
            n = self.merged(run)
        self[run] = n
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return self.merged(text)
        if len(self) > WORDS_KEPT:
            self.clear()
        return sum(map(self.__getitem__, _RUNS.findall(text)))


_counters: dict[int, Counter] = {}


def _count(definition: str, whole: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _counters:
            _counters[key] = Counter(definition, whole)
        count = _counters[key].count
        for batch in slices(batches):
            _, at = utf8(batch.column("text"))
            n = np.array([count(t or "") for t in batch.column("text").to_pylist()], np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at)), pa.array(n)],
                                  ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of each row of
    ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the path of a byte-level BPE file whose cuts are those of ``_PIECES``.
    Special strings inside a text count as the library reads them, as one token each. NULL and
    empty texts have no bytes and no tokens; repeated rows are counted each.
    """
    definition = read_tokenizer(tokenizer)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_count(definition, whole_tokens(definition)), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
