import os
import struct

import pytest
import sentencepiece

from wagelake.llm.piece_tokens import Coder, decode_tokens, encode_texts, read_model_file

TEXTS = ["", "Hello world", "a  b   c ", " lead", "\t tab\n\n  x", "日本語 🎉 \x00 é", " ", "   ", "<s> hi </s> <unk> <0x41>",
         "Unbelievably antidisestablishmentarian " * 300, "x" * 5000, "naïve café, l’été; 12,345.67"]


def record(number, value):
    """One protobuf field: a varint, a float or bytes."""
    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model():
    """A small unigram model with byte fallback, made up for the test."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", -20.0, 6) for i in range(256)]
    texts = ["▁", "▁the", "▁cat", "the", "cat", "s", "a", "t", "c", "h", "e", "▁s", "at", "▁▁", "o", "n"]
    pieces += [(t, -1.3 - 0.37 * i, 1) for i, t in enumerate(texts)]
    body = b"".join(record(1, record(1, t.encode()) + record(2, s) + record(3, k)) for t, s, k in pieces)
    return body + record(2, record(3, 1) + record(35, 1)) + record(3, record(1, b"identity") + record(3, 1) + record(4, 0) + record(5, 1))


def test_byte_pair_model_matches_library(spark):
    model = read_model_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, None])] + [(None, "no id", 1)], "doc_id long, text string, tokens int")
    coded = encode_texts(docs, model)
    rows = {r.id: r for r in coded.collect()}
    assert all(r.same_ids and r.round_trip and len(r.tokens) == r.n_tokens for r in rows.values())
    assert {i: rows[i].tokens for i in range(len(TEXTS))} == {i: original.encode(t) for i, t in enumerate(TEXTS)}
    assert rows[len(TEXTS)].tokens == [] and rows[None].tokens == original.encode("no id")
    decoded = {r.id: r.decoded for r in decode_tokens(coded, model).collect()}
    assert {i: decoded[i] for i in range(len(TEXTS))} == dict(enumerate(TEXTS))
    assert encode_texts(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("by_word", [True, False])
def test_unigram_model_matches_library(by_word):
    model = unigram_model()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = Coder(model)
    assert coder.by_word
    coder.by_word = by_word
    texts = ["the cats sat on the  cat", "", "éa", "thecat hat tea", "s"]
    ids, counts, same, back = coder.encode(texts)
    assert ids.tolist() == [i for t in texts for i in original.encode(t)] and counts.tolist() == [len(original.encode(t)) for t in texts]
    assert same.all() and back.all()
