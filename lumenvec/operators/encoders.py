"""Text encoders: picklable factories that load once per Python worker.

An encoder is a small picklable object with ``dim``, ``cache_key()`` and ``load()``;
``load()`` returns a function from a list of texts to a float matrix of shape
``(len(texts), dim)``.  The heavy part (model weights) is created by ``load()`` inside the
worker, never pickled.

* :class:`TokenHashEncoder` is a deterministic lexical stand-in (feature hashing, Weinberger
  et al. 2009) used for tests and for runs without model weights.  It tests the pipeline,
  not semantic quality.
* :class:`SentenceModelEncoder` runs an ONNX export of a sentence-transformer model
  (mean pooling over the last hidden state, then L2 normalising) with ``onnxruntime`` and
  the ``tokenizers`` fast tokenizer.  Longer texts are read in windows of the model's length.
"""

from __future__ import annotations

import hashlib
import os
import warnings
from functools import lru_cache

import numpy as np

_LOADED: dict[str, object] = {}


def loaded(encoder):
    """The encoder's function, created once per Python process."""
    key = encoder.cache_key()
    fn = _LOADED.get(key)
    if fn is None:
        fn = encoder.load()
        _LOADED[key] = fn
    return fn


@lru_cache(maxsize=1 << 18)
def _token_slot(token: str, dim: int) -> tuple[int, float]:
    digest = hashlib.md5(token.encode("utf-8")).hexdigest()
    position = int(digest[:8], 16) % dim
    sign = 1.0 if int(digest[8], 16) < 8 else -1.0
    return position, sign


class TokenHashEncoder:
    """Signed feature hashing of lower-cased letter-and-digit tokens.

    Tokens are the maximal runs of Unicode letters and digits in the lower-cased text.  For
    each token the hex MD5 of its UTF-8 bytes is taken; its first 8 hex digits modulo
    ``dim`` give the position, and the 9th digit the sign (+1 below 8, else -1).  Repeated
    tokens add up and nothing is normalised, so a text without tokens is the zero vector.
    """

    def __init__(self, dim: int = 384):
        self.dim = int(dim)

    def cache_key(self) -> str:
        return f"token-hash-{self.dim}"

    def load(self):
        import regex

        pattern = regex.compile(r"[\p{L}\p{N}]+")
        dim = self.dim

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for row, text in enumerate(texts):
                for token in pattern.findall((text or "").lower()):
                    position, sign = _token_slot(token, dim)
                    out[row, position] += sign
            return out

        return encode

    def __call__(self, texts: list[str]) -> np.ndarray:
        return loaded(self)(texts)


def mean_of_tokens(encodings, run, windows_per_call: int = 32) -> np.ndarray:
    """One unit vector per text: the mean over the tokens of all its windows.

    ``encodings`` are tokenized texts, whose further windows are in ``overflowing``;
    ``run(ids, mask)`` returns the model's vector of every token of some windows.
    """
    windows = [(i, w) for i, e in enumerate(encodings) for w in [e, *e.overflowing]]
    sums, counts = None, np.zeros(len(encodings))
    for start in range(0, len(windows), windows_per_call):
        part = windows[start : start + windows_per_call]
        ids = np.zeros((len(part), max(len(w.ids) for _, w in part)), dtype=np.int64)
        mask = np.zeros_like(ids)
        for row, (_, w) in enumerate(part):
            ids[row, : len(w.ids)] = w.ids
            mask[row, : len(w.ids)] = w.attention_mask
        hidden = np.asarray(run(ids, mask), dtype=np.float64)
        if sums is None:
            sums = np.zeros((len(encodings), hidden.shape[2]))
        texts = [i for i, _ in part]
        np.add.at(sums, texts, (hidden * mask[:, :, None]).sum(axis=1))
        np.add.at(counts, texts, mask.sum(axis=1))
    means = sums / np.maximum(counts, 1.0)[:, None]
    return (means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)).astype(np.float32)


class SentenceModelEncoder:
    """A sentence-transformer model exported to ONNX, read from ``model_dir``.

    ``model_dir`` holds ``model.onnx`` and ``tokenizer.json``; it must be readable from every
    executor.  The default settings match ``all-MiniLM-L6-v2`` (384 values, 256 tokens).
    """

    def __init__(self, model_dir: str, dim: int = 384, max_tokens: int = 256, threads: int = 1):
        self.model_dir = model_dir
        self.dim = int(dim)
        self.max_tokens = int(max_tokens)
        self.threads = int(threads)

    def cache_key(self) -> str:
        return f"onnx-{self.model_dir}-{self.dim}-{self.max_tokens}"

    def load(self):
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.model_dir, "tokenizer.json"))
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(
            os.path.join(self.model_dir, "model.onnx"), options, providers=["CPUExecutionProvider"]
        )
        inputs = {i.name for i in session.get_inputs()}

        def run(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            feed = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in inputs:
                feed["token_type_ids"] = np.zeros_like(ids)
            return session.run(None, feed)[0]

        def encode(texts: list[str]) -> np.ndarray:
            return mean_of_tokens(tokenizer.encode_batch([t or "" for t in texts]), run)

        return encode

    def __call__(self, texts: list[str]) -> np.ndarray:
        return loaded(self)(texts)


def default_encoder(spark, dim: int = 384):
    """The sentence model named by ``spark.lumenvec.encoderModel``, else the hashing encoder.

    The second case warns: hashing vectors only match words, and must not be stored beside a
    model's vectors.
    """
    from lumenvec.session import ENCODER_MODEL_CONF, _conf

    model_dir = _conf(spark, ENCODER_MODEL_CONF)
    if model_dir:
        return SentenceModelEncoder(model_dir, dim=dim)
    warnings.warn(f"{ENCODER_MODEL_CONF} is not set: texts are encoded by token hashing", stacklevel=2)
    return TokenHashEncoder(dim)
