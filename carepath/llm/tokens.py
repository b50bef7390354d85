"""Token ids of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np

#: Words whose ids a worker process keeps (some 200 bytes each).
KEPT_WORDS = 1_000_000
#: Characters of the longest such word. Text without spaces makes long ones, which hardly repeat.
KEPT_LENGTH = 40
#: A run of Latin-1 letters, then ASCII punctuation but no apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PROBES = ["one", "Two,", "ÉTÉ!!", "straße.", "3,", "it's", "a-b", "&&&", "naïve)."]


class KeptIds(dict):
    """The ids of each word asked for. Those of a short word are kept when it is first seen."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= KEPT_LENGTH:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without special tokens.

    Where the tokenizer treats the words between white space on their own, each different word
    is encoded once and its ids are kept; a plain word (letters, then punctuation) goes straight
    to the tokenizer's merge model, without the normalising that it doesn't need. Probe texts
    decide whether a tokenizer allows that; any other gets the whole texts. The ids are the same
    in every case.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.runs = KeptIds(self._run)
        whole = self._whole(" \n".join(PROBES))
        self.by_word = whole == b"".join(map(self._whole, PROBES))
        plain = self.by_word and whole == b"".join(map(self._word, PROBES))
        self.kept = KeptIds(self._word if plain else self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _run(self, run: str) -> bytes:
        tokens = self.model.tokenize(run if run.isascii() else run.translate(self.letters))
        return pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _word(self, word: str) -> bytes:
        if m := PLAIN_WORD.fullmatch(word):
            return self.runs[m[1].lower()] + self.runs[m[2]]
        return self._whole(word)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; of a null text, none."""
        for text in texts:
            if not self.by_word:
                yield np.frombuffer(self._whole(text or ""), dtype="<u4")
                continue
            if len(self.kept) > KEPT_WORDS:
                self.kept, self.runs = KeptIds(self.kept.encode), KeptIds(self._run)
            words = (text or "").replace("\n", " ").split(" ")
            yield np.frombuffer(b"".join(map(self.kept.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, whatever the number of its tasks."""
    return TextEncoder(path)
