"""Token ids of documents in compact binary files, by canonical length-limited Huffman coding.

Ids are counted over the whole table; frequent ones get short codes, none over ``MAX_BITS`` bits.
A canonical code follows from the code lengths alone, which stand at the start of every file.
Files hold documents in ascending order of their keys, cut into segments.  A segment is a header
with keys, document ends and checkpoints, and then the codes as one string of bits.  A checkpoint
is the bit at which a block of ``BLOCK`` ids starts, so a segment's blocks are decoded side by
side, one id of each at a time, by looking up the next bits in a table.

    file     magic (8 bytes), length of the packed code lengths (uint32), code lengths (zlib)
    segment  documents, ids, bytes of codes (three uint64), keys (int64), whether a key is known
             (uint8), ends of the documents (int64), checkpoints (int64), codes

All numbers are little-endian; codes start at the highest bit of a byte.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenvec.llm.arrow import map_texts, stored
from lumenvec.llm.textscan import TextScan, spans
from lumenvec.llm.warc import open_store
from lumenvec.session import default_parallelism, new_run_dir, ship_library
from lumenvec.sources.tables import table_path

MAGIC = b"HUFFIDS1"
MAX_BITS = 20
#: Ids between two checkpoints.
BLOCK = 512
#: Ids in a segment; a longer document has a segment of its own.
SEGMENT_IDS = 1_000_000
#: Ids in a file, at most about so many.
FILE_IDS = 64_000_000
#: Words whose ids a Python worker remembers.
MAX_WORDS = 1_000_000
END_ID = 2


# -- ids of texts -------------------------------------------------------------------------
class WordIds:
    """Encodes texts word by word, and every distinct word once.

    Right for tokenizers that part texts at white space and drop it.
    """

    def __init__(self, file: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(file), end_id
        self.forget()

    def forget(self) -> None:
        #: Hashes of the known words in ascending order, and where in ``values`` their ids are.
        self.known = np.zeros(0, np.uint64)
        self.start, self.size, self.values = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, a few hundred in one text, and part the ids by their offsets."""
        sizes, values = [], []
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begin = np.cumsum([0, *(len(w) + 1 for w in part)])
            at = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            sizes.append(np.diff(np.searchsorted(at, begin)))
            values.append(np.array(found.ids, np.uint32))
        size = np.concatenate(sizes)
        start = len(self.values) + np.cumsum(size) - size
        self.values = np.concatenate((self.values, *values))
        place = np.searchsorted(self.known, hashes)
        self.known, self.start, self.size = np.insert(self.known, place, hashes), np.insert(self.start, place, start), np.insert(self.size, place, size)

    def __call__(self, texts: list[str | None]) -> dict[str, object]:
        scan = TextScan(texts)
        hashes, first, word = np.unique(scan.word_hash(), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MAX_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            at = first[new]
            # Words and a gap after each, as one text: cheaper to part than to cut out one by one.
            size = scan.word_end[at] - scan.word_start[at] + 1
            codes = scan.codes[spans(scan.word_start[at], size)]
            codes[np.cumsum(size) - 1] = 32
            self.learn(hashes[new], codes[:-1].tobytes().decode("utf-32-le").split(" "))
        slot = np.searchsorted(self.known, hashes)[word]
        size = self.size[slot].astype(np.int64)
        ids = self.values[spans(self.start[slot], size)]
        # Every document before a word has added its end id.
        out = np.full(len(ids) + len(texts), self.end_id, np.int32)
        out[np.arange(len(ids)) + np.repeat(scan.word_doc, size)] = ids
        ends = np.cumsum(np.bincount(scan.word_doc, size, len(texts)).astype(np.int64) + 1)
        offsets = np.concatenate(([0], ends)).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(out))}


_ENCODERS: dict[tuple[str, int], WordIds] = {}


def encode_ids(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """``key`` and ``ids`` of every text, with the end id.  A NULL text has the end id only.

    ``tokenizer_file`` is a file of the tokenizers library, readable from every executor, whose
    tokenizer parts texts at white space and drops it.
    """

    def encode(texts: list[str | None]) -> dict[str, object]:
        if (tokenizer_file, end_id) not in _ENCODERS:
            _ENCODERS[tokenizer_file, end_id] = WordIds(tokenizer_file, end_id)
        return _ENCODERS[tokenizer_file, end_id](texts)

    return map_texts(docs, [F.col(key)], F.col(text), encode, "ids array<int>")


# -- the code -----------------------------------------------------------------------------
def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur, by the package-merge method."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit into codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate((single, packages))
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(single))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        out[used[:singles]] += 1
        taken = 2 * (taken - singles)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, ids of one length in ascending order."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    room = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(room) - room) >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Checkpoints and codes of some ids."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begin = ends - size
    total = int(ends[-1]) if len(ends) else 0
    shifted = codes[ids] << (32 - size - (begin & 7))
    out = np.zeros((total + 7) // 8 + 4)
    for lane in range(4):  # codes share no bit, so bytes can be added up
        out += np.bincount((begin >> 3) + lane, (shifted >> (24 - 8 * lane)) & 255, len(out))
    return begin[::BLOCK], out[: (total + 7) // 8].astype(np.uint8).tobytes()


class Decoder:
    """Looks up the next id, and the length of its code, by the next ``MAX_BITS`` bits."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        room = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
        self.ids, self.size = np.zeros(1 << MAX_BITS, np.int32), np.ones(1 << MAX_BITS, np.uint8)
        filled = int(room.sum())
        self.ids[:filled], self.size[:filled] = np.repeat(order, room), np.repeat(lengths[order], room)

    def unpack(self, data: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        words = (raw[:-3] << np.uint32(24)) | (raw[1:-2] << np.uint32(16)) | (raw[2:-1] << np.uint32(8)) | raw[3:]
        at, last = checkpoints.copy(), 8 * len(data)
        out = np.zeros((BLOCK, len(at)), np.int32)
        for step in range(min(BLOCK, n_ids)):
            bits = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
            out[step] = self.ids[bits]
            at += self.size[bits]
            np.minimum(at, last, out=at)  # past the end of the last block
        return out.T.reshape(-1)[:n_ids]


# -- files --------------------------------------------------------------------------------
def _segment(keys: np.ndarray, known: np.ndarray, ends: np.ndarray, ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> bytes:
    checkpoints, data = pack(ids, codes, lengths)
    head = struct.pack("<3Q", len(keys), len(ids), len(data))
    return b"".join((head, keys.astype("<i8").tobytes(), known.astype(np.uint8).tobytes(), ends.astype("<i8").tobytes(), checkpoints.astype("<i8").tobytes(), data))


def write_token_files(tokens: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids", file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``ids`` of all rows, in ascending order of ``key``, to new files in ``folder``.

    ``tokens`` is read several times, so it should be a stored table.  Returns one row per
    segment: ``part`` (the file's place), ``segment``, ``path``, ``begin``, ``bytes``, ``n_ids``.
    Only these files are complete: a task that was stopped and tried again leaves its unfinished
    file behind under another name.  Rows without key come first; rows that share a key are in
    the order of a hash of their ids.
    """
    spark = tokens.sparkSession
    ship_library(spark)
    # As many rows as the vocabulary has ids.
    counted = tokens.select(F.explode(ids).alias("id")).groupBy("id").agg(F.count("*").alias("n")).toPandas()
    counts = np.bincount(counted["id"], counted["n"]).astype(np.int64) if len(counted) else np.zeros(1, np.int64)
    lengths = code_lengths(counts)
    codes, total = canonical_codes(lengths), int(counts.sum())
    packed = zlib.compress(lengths.tobytes())
    head = MAGIC + struct.pack("<I", len(packed)) + packed
    files = max(1, -(-total // file_ids), min(3 * default_parallelism(spark), total // SEGMENT_IDS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out, at = [], None, len(head)
        name = f"{folder}/part-{uuid.uuid4().hex}.ids"
        for batch in batches:
            values = batch.column(1)
            bounds, flat = values.offsets.to_numpy().astype(np.int64), values.values.to_numpy()
            keys = batch.column(0).fill_null(0).to_numpy()
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            first = 0
            while first < len(keys):
                end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SEGMENT_IDS, "right")) - 1)
                part = flat[bounds[first] : bounds[end]]
                data = _segment(keys[first:end], known[first:end], bounds[first + 1 : end + 1] - bounds[first], part, codes, lengths)
                if out is None:
                    store, path = open_store(name)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    out.write(head)
                out.write(data)
                rows.append((TaskContext.get().partitionId(), len(rows), name, at, len(data), len(part)))
                at, first = at + len(data), end
        if out is not None:
            out.close()
        names = ["part", "segment", "path", "begin", "bytes", "n_ids"]
        types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    dealt = tokens.select(F.col(key).cast("long").alias("key"), F.coalesce(ids, F.array().cast("array<int>")).alias("ids"))
    ordered = dealt.repartitionByRange(files, "key").sortWithinPartitions("key", F.xxhash64("ids"))
    return stored(ordered.mapInArrow(write, "part int, segment int, path string, begin long, bytes long, n_ids long"))


def read_token_files(segments: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    ``segments`` is what ``write_token_files`` returned.  ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    spark = segments.sparkSession
    ship_library(spark)
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("earlier"))
    placed = segments.withColumn("start", before(Window.partitionBy("part").orderBy("segment"))).join(files, "part")
    placed = placed.select("path", "begin", "bytes", (F.col("start") + F.col("earlier")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoders: dict[bytes, Decoder] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(row["path"])
            with store.open_input_file(path) as file:
                head = file.read(len(MAGIC) + 4)
                if head[: len(MAGIC)] != MAGIC:
                    raise ValueError(f"{row['path']} is no token file")
                packed = file.read(struct.unpack("<I", head[len(MAGIC) :])[0])
                file.seek(row["begin"])
                data = file.read(row["bytes"])
            if packed not in decoders:
                decoders = {packed: Decoder(np.frombuffer(zlib.decompress(packed), np.uint8))}
            yield _documents(data, decoders[packed], row["start"], key)

    tasks = max(1, min(segments.count(), 100_000))
    return placed.repartition(tasks).mapInArrow(read, f"`{key}` long, start long, ids binary")


def _documents(data: bytes, decoder: Decoder, start: int, key: str) -> pa.RecordBatch:
    n_docs, n_ids, _ = struct.unpack_from("<3Q", data)
    at = 24
    fields = []
    for kind, n in (("<i8", n_docs), ("u1", n_docs), ("<i8", n_docs), ("<i8", -(-n_ids // BLOCK))):
        fields.append(np.frombuffer(data, kind, n, at))
        at += fields[-1].nbytes
    keys, known, ends, checkpoints = fields
    ids = decoder.unpack(data[at:], checkpoints.astype(np.int64), n_ids).astype("<u4")
    bounds = np.concatenate(([0], ends))
    # 64-bit offsets: a long document's bytes may pass two billion.
    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer((bounds * 4).astype("<i8")), pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays([pa.array(keys, mask=known == 0), pa.array(start + bounds[:-1]), binary.cast(pa.binary())], names=[key, "start", "ids"])


def file_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table, write it to token files and read these back.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.  Defined results: a NULL, empty or blank text has the end id
    only; repeated rows become documents each; an empty table gives an empty result; extra
    columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stored(encode_ids(spark.read.parquet(table_path(folder, "documents")), tokenizer_file), compression="zstd")
    found = read_token_files(write_token_files(tokens, new_run_dir(spark, "token-files")))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
