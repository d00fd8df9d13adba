"""SentencePiece encoding that keeps track of where each piece came from.

A model normalizes a text before it cuts it into pieces: the longest prefix
found in its compiled character map is replaced, over and over, and blanks
become a visible mark.  The normalizer here records the source byte of every
normalized byte, so each piece can be projected back to a span of the
original text.

Where no piece reaches across the start of a marked blank, texts are cut there
and words that occur again are not encoded again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pkgtrace.llm.columns import map_texts

MARK = "▁"
MARK_BYTES = MARK.encode()
REMEMBERED = 200_000


class CharacterMap:
    """A compiled character map: a double-array trie and the replacement texts.

    The blob holds the trie's size in bytes, the trie as 32-bit units, and the
    zero-terminated replacements that the trie's values point into.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Length and replacement of the longest mapped prefix at ``start``; (0, b"") if none."""
        if not self.units:
            return 0, b""
        length, value = 0, 0
        node = self._offset(self.units[0])
        for i in range(start, len(text)):
            node ^= text[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit & 0x100:
                length, value = i + 1 - start, self.units[node] & 0x7FFFFFFF
        if not length:
            return 0, b""
        return length, self.replacements[value:self.replacements.index(0, value)]


class Normalizer:
    """Text normalization of a model, with the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalized text and, for each of its bytes and its end, the source byte offset."""
        raw = text.encode()
        body, source = self._mapped(raw) if self.map.units else (raw, np.arange(len(raw) + 1))
        if self.squeeze:
            blank = np.frombuffer(body, np.uint8) == 32
            keep = ~(blank & np.r_[True, blank[:-1]]) if len(blank) else blank
            kept = np.flatnonzero(keep)
            if len(kept) and blank[kept[-1]]:
                kept = kept[:-1]
            end = source[kept[-1] + 1] if len(kept) else len(raw)
            body, source = np.frombuffer(body, np.uint8)[kept].tobytes(), np.r_[source[kept], end]
        if not body:
            return b"", np.array([len(raw)])
        # A blank takes the three bytes of the mark.
        width = np.where(np.frombuffer(body, np.uint8) == 32, len(MARK_BYTES), 1)
        source = np.r_[np.repeat(source[:-1], width), source[-1:]]
        body = body.replace(b" ", MARK_BYTES)
        if self.prefix:
            body, source = MARK_BYTES + body, np.r_[np.full(len(MARK_BYTES), source[0]), source]
        return body, source

    def _mapped(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        out, source, i = [], [], 0
        while i < len(raw):
            length, new = self.map.longest_prefix(raw, i)
            if not length:
                lead = raw[i]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = raw[i:i + length]
            out.append(new)
            source += [i] * len(new)
            i += length
        return b"".join(out), np.array([*source, len(raw)])


class PieceEncoder:
    """Ids and source spans of texts under one model file."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as f:
            model.ParseFromString(f.read())
        self.normalizer = Normalizer(model.normalizer_spec)
        self.library = SentencePieceProcessor(model_file=model_path)
        # The same pieces, for text that is normalized already.
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.separable = bpe and not any(MARK in p.piece.lstrip(MARK) for p in model.pieces)
        # Bytes of normalized text that each piece covers.
        self.sizes = np.array([1 if self.plain.is_byte(i) else len(p.piece.encode()) for i, p in enumerate(model.pieces)])
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        """Ids of a normalized text; the words in it not seen before are encoded together."""
        if not self.separable or MARK + MARK in text:
            return np.array(self.plain.encode(text), np.int32)
        first, *words = text.split(MARK)
        found = list(map(self.known.get, words))
        if None in found:
            new = list(dict.fromkeys(w for w, ids in zip(words, found) if ids is None))
            encoded = dict(zip(new, self._together(new)))
            found = [encoded[w] if ids is None else ids for w, ids in zip(words, found)]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((w, ids) for w, ids in encoded.items() if len(w) < 100)
        return np.frombuffer(np.array(self.plain.encode(first), np.int32).tobytes() + b"".join(found), np.int32)

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of each word with the mark before it; only the last word can be empty."""
        ids = np.array(self.plain.encode(MARK + MARK.join(words)), np.int32)
        if (ids == self.plain.unk_id()).any():
            return [np.array(self.plain.encode(MARK + w), np.int32).tobytes() for w in words]
        wanted = np.cumsum([len(w.encode()) + len(MARK_BYTES) for w in words])
        last = (ids.itemsize * (np.searchsorted(np.cumsum(self.sizes[ids]), wanted) + 1)).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *last], last)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids and, for each, the byte of the source text where it ends."""
        normalized, source = self.normalizer(text)
        whole = normalized.decode()
        if not whole:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        ids = self._ids(whole)
        ends = np.cumsum(self.sizes[ids])
        if (ids == self.plain.unk_id()).any():  # unknown text: only the library can tell what such a piece covers
            pieces = self.plain.encode(whole, return_type="proto").pieces
            ids = np.array([p.id for p in pieces], np.int32)
            ends = np.cumsum([len(p.surface.encode()) for p in pieces])
        return ids, source[ends].astype(np.int32)


@lru_cache(maxsize=2)
def piece_encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_documents(docs: DataFrame, model_path: str, add_end: bool = True, carry=("doc_id",),
                     text_col: str = "text") -> DataFrame:
    """``carry`` columns, ``ids``, ``ends`` and ``decoded`` of every document.

    ``ends`` has the byte of the original text at which each piece ends; a
    piece starts where the one before it ends.  The end id, if added, covers
    nothing.  ``decoded`` is the text that the ids decode to.  Null and empty
    texts have no pieces but the end id.
    """
    def compute(texts: list[str]) -> dict[str, object]:
        encoder = piece_encoder(model_path)
        all_ids, all_ends, decoded, offsets = [], [], [], [0]
        for text in texts:
            ids, ends = encoder.encode(text)
            if add_end:
                ids = np.append(ids, np.int32(encoder.library.eos_id()))
                ends = np.append(ends, np.int32(len(text.encode())))
            all_ids.append(ids)
            all_ends.append(ends)
            offsets.append(offsets[-1] + len(ids))
            decoded.append(encoder.library.decode(ids.tolist()))
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *x])))
                 for x in (all_ids, all_ends)]
        return {"ids": lists[0], "ends": lists[1], "decoded": decoded}

    return map_texts(docs, compute, "ids array<int>, ends array<int>, decoded string", carry, text_col)
