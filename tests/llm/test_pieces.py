import os
import random

import pytest
import sentencepiece

from lumenvec.llm.pieces import PieceCodec, encode_texts

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a ", "▁", "</s> <0x0A>", "\n\n\t\r", "日本語 テキスト", "👩‍👩‍👧 x", "x" * 500, " " * 60 + "y", "\x00a"]


def test_same_ids_and_text_as_the_library():
    with open(MODEL, "rb") as file:
        codec = PieceCodec(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(" ab▁é\n\rthe日") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text) + [library.eos_id()]
        assert codec.encode(text) == ids
        assert codec.encode_batch([text])[0][1] == codec.decode(ids) == library.decode(ids)


def test_rows_with_odd_values(spark):
    docs = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "a b", 2)], "doc_id long, text string, n_tokens int")
    rows = encode_texts(docs, MODEL, with_ids=True).collect()
    assert sorted(len(r["ids"]) for r in rows) == [1, 1, 3]
    assert encode_texts(docs.limit(0), MODEL).count() == 0
