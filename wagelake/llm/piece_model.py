"""Reads a SentencePiece model file and rebuilds it as a tokenizer of the tokenizers library."""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass, field

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
# Piece types and model types as numbered in the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """What the model file says: pieces (text, score, type), kind of model and normalisation."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    def normalize(self, text: str) -> str | None:
        """The text as pieces spell it, for models that only mark spaces; None for all others."""
        simple = self.add_prefix and self.escape_spaces and not self.charsmap and not self.squeeze_spaces
        return (SPACE + text.replace(" ", SPACE) if text else "") if simple else None


def _fields(data: bytes):
    """(number, value) of each field of a protobuf message: int, 4 or 8 raw bytes, or bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or (varint() if kind == 2 else None)
        if size is None and kind != 2:
            raise ValueError(f"unknown wire type {kind} in model file")
        yield tag >> 3, data[at: at + size]
        at += size


def read_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0" * 4, 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
            if trainer.get(24):
                raise ValueError("models with the space mark at a word's end are not supported")
        elif number == 3:
            norm = dict(_fields(value))
            model.charsmap = norm.get(2, b"")
            model.add_prefix, model.squeeze_spaces, model.escape_spaces = (bool(norm.get(i, 1)) for i in (3, 4, 5))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first."""
    ids = {text: i for i, (text, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-model.pieces[i][1], i, ids[text[:k]], ids[text[k:]]) for text, i in ids.items()
             for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
    return [(model.pieces[a][0], model.pieces[b][0]) for _, _, a, b in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same normaliser, space marks, scores or merges, and byte fallback."""
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        # Pieces that text never turns into get a score no path would choose.
        low = min(score for _, score, _ in model.pieces) - 1000.0
        vocab = [(text, score if kind in (NORMAL, USER_DEFINED) else low) for text, score, kind in model.pieces]
        tokenizer = Tokenizer(models.Unigram(vocab, unknown, model.byte_fallback))
    else:
        vocab = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        tokenizer = Tokenizer(models.BPE(vocab, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=model.byte_fallback))
    space = SPACE if model.escape_spaces else " "
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if model.add_prefix else []
    steps += [normalizers.Replace(" ", SPACE)] if model.escape_spaces else []
    tokenizer.normalizer = normalizers.Sequence(steps)
    # Where no piece has a space mark behind other text, no merge crosses the start of a word: words can be cached.
    if not any(re.search(f"[^{space}]{space}", text) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{space}*[^{space}]+|{space}+"), "isolated")
    own = [AddedToken(text, normalized=False, special=False) for text, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    strip = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer
