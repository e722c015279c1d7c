"""Huffman-coded token files: codes, round trips and agreement with the tokenizer library."""

import os

import numpy as np
import pytest

from lumenvec.llm import token_files
from lumenvec.llm.token_files import BLOCK, Decoder, canonical_codes, code_lengths, encode_ids, pack, read_token_files, write_token_files
from lumenvec.session import new_run_dir


@pytest.mark.parametrize(("counts", "limit"), [([5], 20), ([0, 3, 0, 9], 20), ([1] * 8, 3), ([2**i for i in range(25)], 20), ([2**i for i in range(25)], 6)])
def test_code_lengths_are_prefix_free_and_limited(counts, limit):
    lengths = code_lengths(np.array(counts), limit).astype(int)
    used = lengths[lengths > 0]
    assert (lengths > 0).tolist() == [c > 0 for c in counts] and used.max() <= limit
    assert len(used) == 1 or sum(2.0**-used) == 1


def test_unlimited_codes_are_as_short_as_huffman_codes():
    import heapq

    counts = np.random.default_rng(2).integers(1, 900, 200)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    assert (code_lengths(counts).astype(int) * counts).sum() == total


@pytest.mark.parametrize("n", [0, 1, BLOCK, BLOCK + 1, 5 * BLOCK - 3])
def test_ids_round_trip_from_checkpoints(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.02, n), 3000)
    lengths = code_lengths(np.bincount(ids, minlength=3001))
    checkpoints, data = pack(ids, canonical_codes(lengths), lengths)
    assert Decoder(lengths).unpack(data, checkpoints, n).tolist() == ids.tolist()


def test_files_hold_what_the_library_encodes(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 40)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["it's I'LL <|endoftext|>x y", "É e ́a", "ΑΣ ΣΑΣ a b\x1cc\x85d", "12345 a1b!!?", "don 't <| endoftext|>", None, "", "\n\t", "word " * 3000, "\U0001f600‍ x"]
    rows = [(i * 7 % 10, t) for i, t in enumerate(texts)] + [(3, "twice"), (3, "twice"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS start", "1 AS ids").repartition(4)
    library = Tokenizer.from_file(file)
    expected = sorted(((-1 if k is None else k), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for k, t in rows)
    tokens = encode_ids(docs.drop("ids", "start"), file).cache()
    segments = write_token_files(tokens, new_run_dir(spark, "token-test"), file_ids=2000)
    assert segments.select("path").distinct().count() > 1
    found = sorted(read_token_files(segments).collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], x) for r, x in zip(found, ids, strict=True)) == expected
    keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert keys == sorted(keys)
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert read_token_files(write_token_files(tokens.limit(0), new_run_dir(spark, "token-test"))).count() == 0
