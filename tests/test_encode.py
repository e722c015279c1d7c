"""The distributed encoder: hashing vectors, retries and per-row failure isolation."""

import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from lumenvec.operators.encode import embed, encode_with_retry
from lumenvec.operators.encoders import TokenHashEncoder

# Python workers cannot import this test module; ship its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_hashing_encoder_example():
    vec = TokenHashEncoder(8)(["Introduction to Computer Science"])[0]
    assert vec.tolist() == [0, -1, 0, 0, 0, 0, -1, 0]
    assert not TokenHashEncoder(8)(["", "🙂🙂"]).any()
    a, b = TokenHashEncoder(384)(["Hello World", "  HELLO, world!! "])
    assert np.array_equal(a, b)


class FlakyEncoder:
    """Made-up failing encoder: multi-row calls holding a marked text fail; single calls of
    ``slow`` texts fail once, of ``bad`` texts always."""

    dim = 4

    def cache_key(self):
        return "flaky"

    def load(self):
        calls = {}

        def encode(texts):
            if len(texts) > 1 and any(t.startswith(("slow", "bad")) for t in texts):
                raise RuntimeError("batch failed")
            if len(texts) == 1:
                calls[texts[0]] = calls.get(texts[0], 0) + 1
                if texts[0].startswith("bad") or (texts[0].startswith("slow") and calls[texts[0]] < 2):
                    raise RuntimeError("row failed")
            return np.ones((len(texts), 4), dtype=np.float32)

        return encode


def test_retry_counts_all_calls():
    vecs, attempts, errors = encode_with_retry(FlakyEncoder().load(), ["ok", "slow", "bad"], 4, 3, 0.0)
    assert [v is not None for v in vecs] == [True, True, False]
    assert attempts == [2, 3, 3]
    assert errors[0] is None and errors[1] is None and "row failed" in errors[2]
    vecs, attempts, _ = encode_with_retry(FlakyEncoder().load(), ["ok", "bad"], 4, 1, 0.0)
    assert [v is not None for v in vecs] == [True, False] and attempts == [1, 1]
    with pytest.raises(ValueError):
        embed_df = None
        embed(embed_df, FlakyEncoder(), max_attempts=0)


def test_embed_isolates_failures_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, ("bad" if i == 3 else "slow" if i == 5 else "ok") + str(i)) for i in range(20)],
                               "id bigint, text string")
    outs = []
    for parts, batch in ((1, 32), (5, 3)):
        out = embed(df, FlakyEncoder(), batch_size=batch, retry_delay=0.0, partitions=parts)
        outs.append({r.id: (r.embedding, r.error is None) for r in out.collect()})
    assert outs[0] == outs[1]
    assert outs[0][3] == (None, False)
    assert outs[0][5][1] and len(outs[0]) == 20


def test_embed_texts_are_deterministic(spark):
    texts = spark.createDataFrame([(1, "Introduction to Computer Science"), (2, "")], "id bigint, text string")
    got = {r.id: r.embedding for r in embed(texts, TokenHashEncoder(8), partitions=2).collect()}
    assert got[1] == [0, -1, 0, 0, 0, 0, -1, 0] and got[2] == [0.0] * 8


def test_long_texts_are_encoded_in_windows():
    from types import SimpleNamespace

    from lumenvec.operators.encoders import mean_of_tokens

    def window(ids, more=()):
        return SimpleNamespace(ids=ids, attention_mask=[1] * len(ids), overflowing=list(more))

    table = np.random.default_rng(3).standard_normal((10, 4))  # a stand-in model: one vector per token id
    texts = [window([1, 2, 3], [window([4, 5, 6]), window([7])]), window([8]), window([])]
    for per_call in (1, 2, 32):
        got = mean_of_tokens(texts, lambda ids, mask: table[ids], per_call)
        for row, ids in enumerate([[1, 2, 3, 4, 5, 6, 7], [8]]):
            mean = table[ids].mean(axis=0)
            assert np.allclose(got[row], mean / np.linalg.norm(mean), atol=1e-6)
        assert not got[2].any()
