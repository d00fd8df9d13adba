"""Token counts of documents without producing token ids.

A byte-pair tokenizer first splits a text into pre-tokens and then encodes
each pre-token on its own, so a document's token count is the sum, over its
distinct pre-tokens, of frequency times pieces.  Pieces are counted once per
distinct pre-token and looked up for every document that uses it.

The lookup table lives in the Python worker, not in a shuffled table: a
document has hundreds of distinct pre-tokens, so joining them through a
shuffle would move more bytes than the texts hold.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from pkgtrace.llm.columns import with_text_columns

# The split pattern of byte-level tokenizers.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that every Unicode version classes alike; a text with any other
# is split by the tokenizer itself.
OTHER_SCRIPTS = regex.compile(r"[^\t\n\r -~¡-ɏ–-„]")
# Pre-tokens remembered per worker before the table starts afresh.
REMEMBERED = 1_000_000


class PieceCounter:
    """Token counts by one tokenizer file, with pieces counted per pre-token."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        with open(tokenizer_path, encoding="utf-8") as f:
            spec = json.load(f)
        splitter = spec.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or spec.get("normalizer") or splitter.get("add_prefix_space"):
            raise ValueError("token counts need a byte-level tokenizer without normalizer or prefix space")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.pieces: dict[str, int] = {}

    def pre_tokens(self, text: str) -> Counter:
        """Frequencies of the text's pre-tokens."""
        if OTHER_SCRIPTS.search(text):
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            # The tokenizer shows bytes as printable characters; take the text itself.
            return Counter(text[a:b] for _, (a, b) in split)
        return Counter(SPLIT.findall(text))

    def count(self, texts: list[str]) -> list[int]:
        # Special strings inside a text are tokens of their own: the tokenizer takes the whole text.
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        frequencies = [Counter() if i in whole else self.pre_tokens(t) for i, t in enumerate(texts)]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = list(set().union(*frequencies) - self.pieces.keys())
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.pieces.update(zip(part, map(len, encoded)))
        pieces = self.pieces
        counts = [sum(n * pieces[p] for p, n in f.items()) for f in frequencies]
        for i in whole:
            counts[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False))
        return counts


@lru_cache(maxsize=2)
def piece_counter(tokenizer_path: str) -> PieceCounter:
    return PieceCounter(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, carry=("doc_id",), text_col: str = "text") -> DataFrame:
    """``carry`` columns, ``n_bytes`` and ``n_tokens`` of every document.

    Null and empty texts have no bytes and no tokens; repeated rows stay.
    """
    def compute(texts: list[str]) -> dict[str, object]:
        counter = piece_counter(tokenizer_path)
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": counter.count(texts)}

    return with_text_columns(docs, compute, "n_bytes long, n_tokens long", carry, text_col)
