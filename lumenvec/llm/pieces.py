"""Encode and decode whole texts with a merge-type SentencePiece vocabulary.

An agenda holds all adjacent pairs of symbols that form a piece, ordered by the piece's score
and, among equals, by position.  The best pair is merged until none is left.  No piece of such
a vocabulary has a space after another character, so a text falls apart into words that merge
independently; every task keeps the words it has met, up to a fixed number.

Each Arrow batch's new words are also encoded by the ``sentencepiece`` library in one call, and
the job fails if a result differs.  The vocabulary file is read on the driver and sent to the
tasks with the function, so executors need no copy.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import map_texts
from lumenvec.sources.tables import table_path

SPACE = "▁"
#: A line feed is outside the vocabulary, so nothing merges across it either.
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
#: Words that a task remembers; at this number it starts anew.  Longer words are not kept.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40
#: Words up to this length are merged together.
SHORT_WORD = 48
_NEVER = np.int32(2**31 - 1)


class PieceCodec:
    """Encoder and decoder for one vocabulary, with an end id after each text."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._library.get_piece_size()
        pieces = [self._library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self._library.is_control(i) or self._library.is_unknown(i)}
        self._bytes = {i: int(p[3:5], 16) for i, p in enumerate(pieces) if self._library.is_byte(i)}
        if len(self._bytes) != 256 or any(self._library.is_unused(i) for i in range(size)):
            raise ValueError("the vocabulary needs all byte pieces and no unused pieces")
        self._ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in self._bytes}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self._ids):
            raise ValueError("the vocabulary has pieces that cross words")
        if self._library.normalize("ﬁ  x ") not in (f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}", "ﬁ  x "):
            raise ValueError("the vocabulary changes texts before it encodes them")
        self._byte_ids = {b: i for i, b in self._bytes.items()}
        self._rank = {p: -self._library.get_score(i) for p, i in self._ids.items()}
        self._surface = {i: p.replace(SPACE, " ").encode() for p, i in self._ids.items()}
        self._surface |= {i: bytes([b]) for i, b in self._bytes.items()}
        self._index_pairs(size)
        self._digits = [str(i) for i in range(size)]
        self.end_id = self._library.eos_id()
        self._known: dict[str, str] = {}
        self._decoded: dict[str, str] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, spaces written as in the vocabulary."""
        out: list[int] = []
        for s in self._merge_one(list(word)):
            found = self._ids.get(s)
            if found is None:
                out += [self._byte_ids[b] for b in s.encode()]
            else:
                out.append(found)
        return out

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Ids of many words; those of one length share a matrix of agendas.

        Every step merges the best pair of each word, so all rows stay equally long.  Long
        words and words with characters outside the vocabulary go through ``merge``.
        """
        out: list[list[int]] = [[]] * len(words)
        of_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            of_length.setdefault(len(word), []).append(i)
        for length, group in of_length.items():
            if length > SHORT_WORD:
                for i in group:
                    out[i] = self.merge(words[i])
                continue
            where = np.array(group)
            codes = np.frombuffer("".join([words[i] for i in group]).encode("utf-32-le"), np.uint32)
            symbols = self._char_ids[np.minimum(codes, len(self._char_ids) - 1)].reshape(-1, length)
            strange = (symbols < 0).any(axis=1)
            for i in where[strange].tolist():
                out[i] = self.merge(words[i])
            where, symbols = where[~strange], symbols[~strange]
            agenda = self._pair_rank(symbols[:, :-1], symbols[:, 1:])
            while len(where):
                rows = np.arange(len(where))
                best = agenda.argmin(axis=1) if agenda.shape[1] else np.zeros(len(where), np.int64)
                rank = agenda[rows, best] if agenda.shape[1] else np.full(len(where), _NEVER)
                done = rank == _NEVER
                if done.any():
                    for i, ids in zip(where[done].tolist(), symbols[done].tolist(), strict=True):
                        out[i] = ids
                    where, symbols, agenda, best, rank = (x[~done] for x in (where, symbols, agenda, best, rank))
                    if not len(where):
                        break
                    rows = rows[: len(where)]
                left = np.arange(symbols.shape[1] - 1) <= best[:, None]
                symbols = np.where(left, symbols[:, :-1], symbols[:, 1:])
                symbols[rows, best] = self._id_of_rank[rank]
                agenda = np.where(left[:, :-1], agenda[:, :-1], agenda[:, 1:])
                for at in (best - 1, best):
                    has = np.flatnonzero((at >= 0) & (at < agenda.shape[1]))
                    at = at[has]
                    agenda[has, at] = self._pair_rank(symbols[has, at], symbols[has, at + 1])
        return out

    def _index_pairs(self, size: int) -> None:
        """A hash table from pairs of ids to the rank of the piece that they form."""
        order = sorted(self._rank, key=self._rank.__getitem__)
        self._id_of_rank = np.array([self._ids[p] for p in order], np.int32)
        pairs = [(self._ids[p[:i]] * size + self._ids[p[i:]], r) for r, p in enumerate(order) for i in range(1, len(p)) if p[:i] in self._ids and p[i:] in self._ids]
        key, rank = np.array(pairs, np.int64).reshape(-1, 2).T
        self._size, self._mask = size, (1 << (4 * len(key)).bit_length()) - 1
        self._pair_keys = np.full(self._mask + 1, -1, np.int64)
        self._pair_ranks = np.full(self._mask + 1, _NEVER, np.int32)
        slot, self._probes = self._slot(key), 0
        while len(key):
            free = self._pair_keys[slot] < 0
            self._pair_keys[slot[free]] = key[free]
            placed = self._pair_keys[slot] == key
            self._pair_ranks[slot[placed]] = rank[placed]
            key, rank, slot = key[~placed], rank[~placed], (slot[~placed] + 1) & self._mask
            self._probes += 1
        self._char_ids = np.full(65_536, -1, np.int32)
        for p, i in self._ids.items():
            if len(p) == 1 and ord(p) < 65_535:
                self._char_ids[ord(p)] = i

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key * 0x9E3779B97F4A7C1 >> 20) & self._mask

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) * self._size + b
        slot = self._slot(key)
        out = np.where(self._pair_keys[slot] == key, self._pair_ranks[slot], _NEVER)
        for step in range(1, self._probes):
            open_ = np.flatnonzero((out == _NEVER).ravel() & (self._pair_keys[slot] >= 0).ravel())
            if not len(open_):
                break
            slot = (slot + 1) & self._mask
            found = self._pair_keys[slot] == key
            out = np.where(found, self._pair_ranks[slot], out)
        return out

    def _merge_one(self, symbols: list[str]) -> list[str]:
        """The agenda as a heap, so that a word of n characters takes about n log n steps."""
        rank, n = self._rank, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            # A pair is stale once either of its symbols went into another one.
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (p := symbols[left] + symbols[after[left]]) in rank:
                    heapq.heappush(agenda, (rank[p], left, p))
        return [s for s in symbols if s]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; control ids have none, and one leading space is the encoder's own."""
        text = b"".join(self._surface.get(i, b"") for i in ids).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def _learn(self, words: list[str]) -> None:
        """Encode new words, compare them with the library, and remember them."""
        made = self.merge_all(words)
        # The library itself puts one space before every text, an empty one excepted.  A word
        # without a space follows a line feed, which has an id of its own.
        expected = self._library.encode([w[1:] if w[0] == SPACE else "\n" + w for w in words], num_threads=1)
        for word, ids, other in zip(words, made, expected, strict=True):
            if ids != (other if word[0] == SPACE else other[2:]) and word != SPACE:
                raise RuntimeError(f"the library encodes {word!r} as {other}, the agenda as {ids}")
            self._known[word] = " ".join([self._digits[i] for i in ids])
            self._decoded[word] = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "replace")

    def encode_batch(self, texts: list[str | None]) -> list[tuple[str, str]]:
        """Ids (decimal, one space between) and decoded text of every text."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
            self._decoded.clear()
        new = list(set(itertools.chain.from_iterable(split)).difference(self._known))
        self._learn(new)
        out = []
        for words in split:
            ids = " ".join(map(self._known.__getitem__, words))
            text = "".join(map(self._decoded.__getitem__, words)).removeprefix(" ")
            out.append((f"{ids} {self.end_id}" if ids else str(self.end_id), text))
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self._known[word], self._decoded[word]
        return out

    def encode(self, text: str | None) -> list[int]:
        """All ids of a text, the end id included."""
        return [int(x) for x in self.encode_batch([text])[0][0].split()]


_CODECS: dict[bytes, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The codec of a vocabulary, built once per Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token count and digests of ids and decoded text of every row; ``ids`` too if asked for.

    Defined results: a NULL or empty text has the end id alone and decodes to the empty text;
    repeated rows stay; an empty table gives an empty result; extra columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(texts: list[str | None]) -> dict[str, object]:
        pairs = codec_for(model).encode_batch(texts)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out = {
            "n_tokens": np.array([ids.count(" ") + 1 for ids, _ in pairs], np.int64),
            "ids_sha256": pa.array([digest(ids) for ids, _ in pairs], pa.string()),
            "decoded_sha256": pa.array([digest(decoded) for _, decoded in pairs], pa.string()),
        }
        if with_ids:
            out["ids"] = pa.array([np.array(ids.split(), np.int32) for ids, _ in pairs], pa.list_(pa.int32()))
        return out

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return map_texts(docs, [F.col(key)], F.col(text), run, schema)


def tokenize_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every row of the whole ``documents`` table.

    ``model_file`` defaults to the vocabulary ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(table_path(folder, "documents")), model_file)
