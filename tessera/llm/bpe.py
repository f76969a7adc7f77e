"""BPE encoding and decoding of whole texts, exactly as the ``tokenizers`` library does.

A long text is encoded as a tree: halves, and halves of them, are encoded on
their own; around each join a window is encoded again, and grows until a token
on either side agrees exactly.  A BPE sequence is right if each pair of
neighbours is, so one shared token on either side is enough to splice the three
parts.  Where a tokenizer drops white space, the words between ASCII white space
are encoded once and remembered, and the parts are joined word by word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm import tables
from tessera.llm.words import blocks

TOKENIZER = "word_bpe_49k.json"
# Text over this many characters is encoded in parts.
PIECE = 4096
MARGIN = 64
# Words, and their parts, remembered before each memory is emptied.
MEMORY, PART_MEMORY = 300_000, 600_000
BLOCK_BYTES = 1 << 20

WORD = re.compile("[^ \t-\r]+")
# Words of Latin letters, and the marks that may follow them.
LETTERS = [chr(i) for i in (*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256)) if i != 223]
MARKS = [chr(i) for i in range(33, 127) if not chr(i).isalnum()]
PLAIN = re.compile(f"([{''.join(LETTERS)}]+)([{re.escape(''.join(MARKS))}]*)")
# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}


class Tokens:
    """Token ids with the range of characters that each one covers."""

    def __init__(self, ids: Sequence[int], spans: Sequence[tuple[int, int]], shift: int = 0):
        self.ids = np.asarray(ids, np.int64)
        self.spans = np.asarray(spans, np.int64).reshape(-1, 2) + shift

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.spans[part])

    def alone(self, begin: int, end: int) -> dict[tuple[int, int, int], int]:
        """Tokens within [begin, end) that share no character with a neighbour, by range and id."""
        lo = int(np.searchsorted(self.spans[:, 0], begin))
        hi = int(np.searchsorted(self.spans[:, 1], end, "right"))
        low, high = self.spans[:, 0], self.spans[:, 1]
        return {(int(low[i]), int(high[i]), int(self.ids[i])): i for i in range(lo, hi)
                if low[i] < high[i] and (i == 0 or high[i - 1] <= low[i])
                and (i + 1 == len(low) or high[i] <= low[i + 1])}


def splice(*parts: Tokens) -> Tokens:
    return Tokens(np.concatenate([p.ids for p in parts]), np.concatenate([p.spans for p in parts]))


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, begin: int, at: int, end: int) -> Tokens:
    """The tokens of ``text[begin:end]`` from those of its parts before and after ``at``."""
    margin = MARGIN
    while True:
        lo, hi = max(begin, at - margin), min(end, at + margin)
        part = tokenizer.encode(text[lo:hi], add_special_tokens=False)
        window = Tokens(part.ids, part.offsets, lo)
        before, after = window.alone(lo, at), window.alone(at, hi)
        old_left, old_right = left.alone(lo, at), right.alone(at, hi)
        same_left = [k for k in before if k in old_left]
        same_right = [k for k in after if k in old_right]
        if (same_left or lo == begin) and (same_right or hi == end):
            i, a = (old_left[same_left[-1]], before[same_left[-1]]) if same_left else (0, 0)
            j, b = (old_right[same_right[0]], after[same_right[0]]) if same_right else (len(right.ids), len(window.ids))
            return splice(left[:i], window[a:b], right[j:])
        margin *= 2


def encode_tree(tokenizer: Tokenizer, text: str, piece: int = PIECE) -> np.ndarray:
    """Token ids of one long text, from parts of at most ``piece`` characters."""
    cuts = [0, len(text)]
    while cuts[1] - cuts[0] > piece:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    parts = [Tokens(x.ids, x.offsets, a) for x, a in zip(leaves, cuts)]
    while len(parts) > 1:
        joined = [join(tokenizer, text, parts[i], parts[i + 1], *cuts[i:i + 3]) for i in range(0, len(parts) - 1, 2)]
        if len(parts) % 2:
            joined.append(parts[-1])
        parts, cuts = joined, [*cuts[:-1:2], cuts[-1]]
    return parts[0].ids


class WordTokens:
    """Stands in for a tokenizer: numbers of whole words as tokens, for a text whose words are encoded one by one."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}

    def encode(self, text: str, add_special_tokens: bool = False) -> SimpleNamespace:
        words = WORD.findall(text)
        for word in set(words).difference(self.numbers):
            self.numbers[word] = len(self.numbers)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        edges = np.diff(np.r_[False, (codes != 32) & ((codes < 9) | (codes > 13)), False].view(np.int8))
        return SimpleNamespace(ids=np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)),
                               offsets=np.flatnonzero(edges).reshape(-1, 2))

    def encode_batch(self, texts: list[str], add_special_tokens: bool = False) -> list[SimpleNamespace]:
        return [self.encode(t) for t in texts]


class Codec:
    """A tokenizer file ready to encode and decode blocks of texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

        def encode(x: str) -> list[int]:
            return self.tokenizer.encode(x, add_special_tokens=False).ids

        probe = ["The", "end,", "x1", "(Zoé)", "don't", "...", "9"]
        self.drops_space = all(encode(s.join(["", *probe, ""])) == [i for w in probe for i in encode(w)]
                               for s in (" ", "\n", "\t ", "  \r\n"))
        # Where letters are lower-cased and apart from marks, plain words need only the merges.
        self.plain = False
        if self.drops_space:
            samples = [*LETTERS, *MARKS, *(f"{a}{a}{b}{b}" for a, b in zip(LETTERS, MARKS * 4)), "The", "Thé", "ÉCOLE,", "end.\"", "X***"]
            self.plain = all(self._plain_word(w) == np.array(encode(w), "<u4").tobytes() for w in samples if PLAIN.fullmatch(w))
        self.names = None
        if self.tokenizer.decoder is None:
            self.names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def _merged(self, part: str) -> bytes:
        """The ids of letters or of marks alone."""
        found = self.parts.get(part)
        if found is None:
            names = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_NAMES)
            found = self.parts[part] = array("I", [t.id for t in self.merges.tokenize(names)]).tobytes()
        return found

    def _plain_word(self, word: str) -> bytes | None:
        parts = PLAIN.fullmatch(word)
        return self._merged(parts[1].lower()) + (self._merged(parts[2]) if parts[2] else b"") if parts and len(word) < 100 else None

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        short = [x for x in texts if len(x) <= PIECE]
        found = iter(self.tokenizer.encode_batch_fast(short, add_special_tokens=False))
        return [np.array(next(found).ids if len(x) <= PIECE else encode_tree(self.tokenizer, x), "<u4").tobytes()
                for x in texts]

    def _words(self, text: str, piece: int) -> list[bytes]:
        """The words of a text; those of a long one come from its parts."""
        if len(text) <= piece:
            return text.encode().split()
        words = WordTokens()
        order = encode_tree(words, text, piece)
        known = [w.encode() for w in words.numbers]
        return [known[i] for i in order.tolist()]

    def encode(self, texts: list[str], piece: int = PIECE) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts of separate words are cut into parts over ``piece`` characters.
        """
        if not self.drops_space:
            return self._encode_all(texts)
        split = [self._words(x, piece) for x in texts]
        new = list(set().union(*split).difference(self.words))
        if len(self.words) + len(new) > MEMORY:
            self.words.clear()
            new = list(set().union(*split))
        if len(self.parts) > PART_MEMORY:
            self.parts.clear()
        rest = []
        for word in new:
            ids = self._plain_word(word.decode()) if self.plain else None
            if ids is None:
                rest.append(word)
            else:
                self.words[word] = ids
        self.words.update(zip(rest, self._encode_all([w.decode() for w in rest])))
        return [b"".join([self.words[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of some ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.names is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join([self.names[i] for i in numbers if i in self.names])


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a file, loaded once per process."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _coded(tokenizer: str, names: list[str], decoded: bool):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            text = batch.column("text")
            for lo, hi in blocks(text, BLOCK_BYTES):  # few texts are held as ids and again as text at once
                ids = own.encode([t or "" for t in text[lo:hi].to_pylist()])
                new = {"ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}
                if decoded:
                    new["decoded"] = pa.array([own.decode(x) for x in ids], pa.string())
                kept = [batch.column(n)[lo:hi] for n in names]
                yield pa.RecordBatch.from_arrays([*kept, *new.values()], [*names, *new])

    return code


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decoded: bool = True) -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and, if asked for, ``decoded`` for each whole ``text``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``tokenizer`` is a file that
    every executor can read; columns of these names are replaced.  A null or
    empty text has no ids and decodes to an empty text.
    """
    new = {"ids": T.BinaryType(), "n_tokens": T.LongType()} | ({"decoded": T.StringType()} if decoded else {})
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("ids", "n_tokens", "decoded")]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in new.items())])
    names = [f.name for f in kept]
    return docs.select(*names).mapInArrow(_coded(tokenizer or default_tokenizer(), names, decoded), schema)


def bpe_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    docs = encode_documents(tables.read(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
