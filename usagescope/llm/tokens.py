"""Token ids of whole texts by two kinds of vocabulary, with each distinct word encoded once."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import accumulate, chain
from types import MappingProxyType

import numpy as np
import sentencepiece
import tiktoken

#: How the texts of the byte-level vocabulary are cut before byte pairs are merged.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Strings that a text may hold as tokens of their own, where a caller wants them so.
SPECIAL = MappingProxyType({"<|endoftext|>": 50256})

#: Characters of distinct words that an encoder remembers at once.
REMEMBERED = 4_000_000


#: Stands for the ids of a word that can't be encoded by itself; no vocabulary has this id.
_WHOLE = b"\xff\xff\xff\xff"


class _WordEncoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids, from the ids of their words.

    A space that stands alone starts a token of its own, so a text can be cut there. Next to other white space it
    may not, and such a text is encoded whole.
    """

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _whole(self, text: str) -> bytes:
        """The ids of a space and the text."""
        raise NotImplementedError

    def _learn(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word behind a space."""
        raise NotImplementedError

    def after_space(self, texts: list[str]) -> list[bytes]:
        """For each text, the ids of a space and the text."""
        return [self._whole(t) if _WHOLE in data else data for t, data in zip(texts, self._words([t.split(" ") for t in texts]), strict=True)]

    def _words(self, texts: list[list[str]]) -> list[bytes]:
        """For each list of words, their ids, each behind a space."""
        if self._held > REMEMBERED:
            self._known.clear()
            self._held = 0
        if new := set(chain.from_iterable(texts)).difference(self._known):
            alone = [w for w in new if w and not (w[0].isspace() or w[-1].isspace())]
            self._known.update(dict.fromkeys(new, _WHOLE))
            if alone:
                self._known.update(zip(alone, self._learn(alone), strict=True))
            self._held += sum(map(len, new))
        return [b"".join(map(self._known.__getitem__, words)) for words in texts]


class Encoder(_WordEncoder):
    """The byte-level vocabulary, whose tokens always give back the text."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._starts_word = np.zeros(max(ranks.values()) + 1, bool)
        self._starts_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, text: str, special: Mapping[str, int] = MappingProxyType({})) -> bytes:
        """The ids of the text. Names of special tokens are ordinary text unless they are given."""
        for name, number in special.items():
            if name in text:
                others = {k: v for k, v in special.items() if k != name}
                return number.to_bytes(4, "little").join(self.encode(part, others) for part in text.split(name))
        first, space, rest = text.partition(" ")
        if space and first and not first[-1].isspace() and _WHOLE not in (data := self._words([rest.split(" ")])[0]):
            return self._plain(first) + data
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text).astype("<u4").tobytes()

    def _whole(self, text: str) -> bytes:
        return self._plain(" " + text)

    def _learn(self, words: list[str]) -> Iterable[bytes]:
        ids = self._encoding.encode_to_numpy(" " + " ".join(words))
        starts = (4 * np.flatnonzero(self._starts_word[ids])).tolist()
        data = ids.astype("<u4").tobytes()
        return [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)], strict=True)]


class PieceEncoder(_WordEncoder):
    """A vocabulary of text pieces, which puts a space before every text; no piece reaches over a space into the next word.

    A text that its pieces do not give back byte for byte has no ids.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(p.id_to_piece, range(p.get_piece_size()))
        #: The bytes that each id stands for.
        self.tokens = [bytes([int(t[3:5], 16)]) if p.is_byte(i) else t.replace("\u2581", " ").encode() for i, t in enumerate(names)]

    def _keeps(self, text: str, ids: list[int]) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode()

    def _whole(self, text: str) -> bytes:
        ids = self._processor.encode(text)
        return np.array(ids, "<u4").tobytes() if self._keeps(text, ids) else b""

    def _learn(self, words: list[str]) -> Iterable[bytes]:
        ids = self._processor.encode(words, num_threads=1)
        data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = list(accumulate(4 * len(i) for i in ids))
        return [data[i:j] if self._keeps(w, k) else _WHOLE for w, k, i, j in zip(words, ids, [0, *ends], ends, strict=False)]


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens with their ids, from the content of a file that lists base64 tokens with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@cache
def encoder(ranks: bytes) -> Encoder:
    """The encoder for the content of a rank file; one for each process."""
    return Encoder(read_ranks(ranks))


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder for the content of a model file; one for each process."""
    return PieceEncoder(model)
