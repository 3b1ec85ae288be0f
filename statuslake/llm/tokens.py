"""Token ids of whole texts, encoded inside Spark tasks.

Ids come back as little-endian unsigned 32-bit numbers.  Null and empty texts have none, and
strings that name special tokens are ordinary text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: Ends every document in a token stream.
END_ID = 1

#: How byte-level tokenizers part a text.
_PARTS_WITH_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How word tokenizers part lower-case Latin text: letters, single digits, runs of other signs.
_LATIN_WORDS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ſ]+|[0-9²³¹¼-¾]|[^\\sa-zªµºß-öø-ſ0-9²³¹¼-¾]+")
#: Beyond Latin letters, common signs and dashes, the library decides what is a word.
_UNUSUAL = re.compile("[^\0-\x1b -ſ\u2010-\u2027]")
_SPACES = re.compile("[ \t\r\n]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_names() -> dict[int, str]:
    """Vocabularies write printable bytes as themselves and number the others from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


_BYTE_NAMES = _byte_names()


def _load(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class ByteEncoder:
    """Encodes with a byte-level BPE file of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids in a fifth of the time, since the ids of such files ascend
    in the order of their merges.  It refuses very long runs of white space; texts with those
    go to the library itself.
    """

    def __init__(self, path: str):
        import tiktoken

        self._tokenizer = _load(path)
        byte_of = {name: byte for byte, name in _BYTE_NAMES.items()}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ranks = {bytes(map(byte_of.__getitem__, name)): i for name, i in vocabulary.items()}
        self._quick = tiktoken.Encoding("bytes", pat_str=_PARTS_WITH_SPACE, mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        try:
            return self._quick.encode_to_numpy(text or "").tobytes()
        except ValueError:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; none for special tokens."""
        out = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._ranks.items():
            out[i] = token
        return out


class WordEncoder:
    """Encodes with a BPE file whose tokens mark word ends, in lower case without white space.

    Such tokenizers never merge across words, so a word has the same ids wherever it stands.
    They are kept, and only new words go to the library.  ``keep`` bounds how many are
    remembered; it changes speed only.
    """

    def __init__(self, path: str, keep: int = 500_000):
        self._tokenizer, self._keep = _load(path), keep
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if not _UNUSUAL.search(text or ""):
            words = _LATIN_WORDS.findall((text or "").lower())
        else:
            words = []
            for stretch in _SPACES.split(text):
                words += [stretch] if _UNUSUAL.search(stretch) else _LATIN_WORDS.findall(stretch.lower())
        known = self._known
        if len(known) > self._keep:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join(map(known.__getitem__, words))

    def _ids(self, word: str) -> bytes:
        if _UNUSUAL.search(word):
            return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        tokens = self._model.tokenize(word.encode().decode("latin-1").translate(_BYTE_NAMES))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])


@functools.lru_cache(maxsize=2)
def shared_encoder(kind: type, path: str) -> ByteEncoder | WordEncoder:
    """The encoder that the tasks of a Python process share: loaded once, and it knows earlier words."""
    return kind(path)
