"""Token ids of whole texts by a public tokenizer file, with a bounded memory of words seen."""

from __future__ import annotations

import os
import unicodedata

import numpy as np

WORDS_KEPT = 1 << 19


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteLetters:
    """A word as the byte-level model spells it: a printable letter for each of its bytes."""

    _KEPT = [*range(33, 127), *range(161, 173), *range(174, 256)]
    _TABLE = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_KEPT)))}

    @classmethod
    def spell(cls, text: str) -> str:
        return text.encode().decode("latin-1").translate(cls._TABLE)

    @classmethod
    def bytes_by_letter(cls) -> dict[str, int]:
        return {chr(cls._TABLE.get(b, b)): b for b in range(256)}


#: Marks that often end a word; the tokenizers cut between a letter and any of them.
MARKS = ".,;:!?%*&$#|"


class Words(dict):
    """Ids of single words as bytes, encoded on first sight."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and unicodedata.is_normalized("NFC", word) and not set("Σİ") & set(word):
            low = word.lower()
            ids = self[low] if low != word else np.array(
                [t.id for t in self.model.tokenize(ByteLetters.spell(word))], np.uint32).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        self[word] = ids
        return ids


class Encoder:
    """Ids as the library gives them without added special tokens.

    A tokenizer that drops white space and case encodes each word by itself, so words are
    encoded once and looked up afterwards; others encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        self.words = Words(self.tokenizer)
        probe = ["The", "cat's", "", "well-fed.", "é", "3x", "Éa,"]
        ids = self.tokenizer.encode(" ".join(probe) + "\n", add_special_tokens=False).ids
        self.by_word = np.array(ids, np.uint32).tobytes() == b"".join(self.words[w] for w in probe)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(e.ids, np.uint32) for e in
                    self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        word = self.words.__getitem__
        return [np.frombuffer(b"".join(map(word, text.replace("\n", " ").split(" "))), np.uint32)
                for text in texts]


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder for a definition; a Python worker keeps one from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
