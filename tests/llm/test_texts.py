"""Operators on single texts, each against a plain version or the tokenizer library."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pkgtrace.llm import decontamination, pieces, quality_model, quality_rules, sequences, token_counts

# Texts made up for these tests.
TEXTS = [None, "", " ", "  two  blanks   three \n\n end ", "Hello, world! It's 2024: naïve café — déjà vu…", "日本語のテキスト と 한국어 😀",
         "a<|endoftext|>b </s> <unk> ▁mark ▁▁", "tab\tnew\r\nline nbsp​zero\x1c\x85", "word " * 3000, "x" * 5000,
         "The same line.\nThe same line.\nThe same line.\nAnother one.", "ÀÉ" * 50 + "\0", "'s 't I'll we've", "\n" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None), (None, "no id here", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), carry=("doc_id", "text", "n_tokens")).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False)), r.text
        assert r.n_bytes == len((r.text or "").encode())


def test_pieces_equal_the_library_and_cover_the_text(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for r in pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), carry=("doc_id", "text")).collect():
        text = r.text or ""
        assert r.ids == library.encode(text, add_eos=True), text
        assert r.decoded == library.decode(r.ids)
        assert r.ends == sorted(r.ends) and r.ends[-1] == len(text.encode())


def test_pieces_project_to_their_own_bytes():
    encoder = pieces.piece_encoder(tokenizer_file("piece_bpe_32k.model"))
    text = "Déjà vu, 日 twice"
    ids, ends = encoder.encode(text)
    spans = zip([0, *ends.tolist()], ends.tolist())
    for i, (a, b) in zip(ids.tolist(), spans):
        piece = encoder.library.id_to_piece(i)
        source = text.encode()[a:b]
        assert source == (bytes([int(piece[3:5], 16)]) if encoder.library.is_byte(i) else
                          piece.replace("▁", " ").encode()) or a == 0 and source == piece.lstrip("▁").encode()


@pytest.mark.parametrize("text", ["Ａ ①  x ﬁ", "  plain  text ", "é ㍿ ½", "", "   ", "Tab\tand　wide", "日本 ｶﾞ"])
def test_normalizer_follows_a_compiled_character_map(text):
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    normalized, source = pieces.Normalizer(model.normalizer_spec)(text)
    expected = library.normalize(text)
    assert normalized.decode() == expected
    assert len(source) == len(normalized) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


def test_benchmark_text_is_found_word_by_word(spark, docs):
    items = [("a", "One two three four five six seven eight nine ten eleven"), ("b", "déjà vu"), ("c", None), ("d", " .,"),
             ("b", "déjà vu"), (None, "hello world"), ("e", "two blanks three end")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    extra = spark.createDataFrame([(50, "x TWO three; four five six seven eight nine ten eleven twelve"),
                                   (51, "one two three four five six seven eight nine x ten")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(extra)
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(low))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(item)
    for block_bytes in (decontamination.BLOCK_BYTES, 20):  # one hash set, and several
        for r in decontamination.find_contamination(rows, benchmark, ("doc_id", "text"), block_bytes=block_bytes).collect():
            w, hit, found = words(r.text), set(), set()
            for window, who in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= who
            assert (r.n_words, r.hit_words, r["items"]) == (len(w), sorted(hit), sorted(found - {None})), r.text
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_a_large_benchmark_takes_little_memory():
    rng = np.random.default_rng(1)
    items = [(str(i), " ".join(f"word{x}" for x in rng.integers(0, 20_000, 500))) for i in range(600)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    windows = decontamination.WindowSet(items)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 12 * size
    spans, found = windows.scan(decontamination.words_of("x " + items[7][1]))
    assert found == {"7"} and spans[0] == 1 and spans[-1] == 501


def test_rule_counts_equal_a_plain_version(spark, docs):
    trusted = spark.createDataFrame([(4,), (10,), (4,), (None,)], "doc_id long")
    ratios = quality_rules.log_ratios(docs, trusted)
    for r in quality_rules.apply_rules(docs, ratios, ("doc_id", "text")).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if found[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text
        assert r.base_failed == (len(w) < 50 or len(covered) > len(w) / 2)
    assert not quality_rules.log_ratios(docs.limit(0), trusted).count()
    untrusted = quality_rules.log_ratios(docs, trusted.limit(0)).collect()
    assert len(untrusted) == len(TEXTS) + 1 and not any(r.log_ratio for r in untrusted)


def made_up_corpus(size, words):
    """Texts made up for these tests: every fourth is junk and has words of its own."""
    rng = np.random.default_rng(5)
    def text(i):
        kind = "junk" if i % 4 == 0 else "word"
        return " ".join(f"{kind}{x}" for x in rng.integers(0, words, 200))
    return [(i, text(i)) for i in range(size)]


def test_ratios_equal_plain_counts(spark):
    rows = made_up_corpus(60, 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    trusted = {i for i, _ in rows if i % 4 > 1}
    listed = spark.createDataFrame([(i,) for i in trusted], "doc_id int")
    ratios = quality_rules.log_ratios(docs, listed)
    got = {r.doc_id: r.log_ratio for r in quality_rules.apply_rules(docs, ratios).collect()}
    # More ranges, and tasks that hold the sums of few documents, as in a large corpus.
    narrow = quality_rules.log_ratios(docs, listed, chars_per_range=60, docs_held=25)
    assert {r.doc_id: r.log_ratio for r in quality_rules.apply_rules(docs, narrow).collect()} == pytest.approx(got, abs=1e-9)
    grams = {i: [*t.split(), *zip(t.split(), t.split()[1:])] for i, t in rows}
    n_all = Counter(g for i in grams for g in grams[i])
    n_trusted = Counter(g for i in trusted for g in grams[i])
    share = n_trusted.total() / n_all.total()
    for i, found in grams.items():
        own = Counter(found) if i in trusted else Counter()
        expected = np.mean([np.log(((n_trusted[g] - own[g]) / share + 2) / (n_all[g] + 2)) for g in found])
        assert got[i] == pytest.approx(expected, abs=1e-4)


def test_long_documents_get_the_low_places_however_they_arrive():
    random = np.random.default_rng(7)
    hashes = [random.integers(0, 1 << 63, n).astype(np.uint64) for n in range(400)]
    trusted = np.arange(400) % 3 == 0

    def sent(order: np.ndarray) -> list[tuple]:
        return list(quality_rules._block_rows(0, order.tolist(), [hashes[i] for i in order], trusted[order], 10))

    rows = sent(np.arange(400))
    assert rows == sent(random.permutation(400))
    (parts,) = [row[-1] for row in rows if row[0] < 0 and row[-1]]
    sizes = quality_rules.unpacked(parts[8:], 400, np.int64)
    assert sizes.tolist() == [*range(399, -1, -3), *(n for n in range(399, -1, -1) if n % 3)]


def test_every_trusted_document_counts(spark):
    docs = spark.range(50_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.floor(F.col("id") / 2)).alias("text"))
    ratios = quality_rules.log_ratios(docs, docs)  # all are trusted, and each word stands in one other document
    scores = quality_rules.apply_rules(docs, ratios).groupBy("log_ratio").count().collect()
    assert [(round(r.log_ratio, 3), r["count"]) for r in scores] == [(round(np.log(3 / 4), 3), 50_500)]


def test_trusted_documents_do_not_vouch_for_themselves(spark):
    """Invented words, half of the texts with them trusted: all get the same verdict, as do usual texts."""
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(f"invented{x}" for x in rng.integers(0, 10 ** 9, 100))) for i in range(40)]
    rows += [(i, " ".join(f"usual{x}" for x in rng.integers(0, 50, 100))) for i in range(40, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ratios = quality_rules.log_ratios(docs, docs.filter("doc_id % 2 = 0"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, ratios).collect()}
    assert kept == {i: i >= 40 for i in range(400)}


def test_junk_is_rejected_however_large_the_corpus(spark):
    rows = made_up_corpus(6000, 2_000)  # words recur, but most pairs of words stand in one text only
    for size in (300, 6000):
        docs = spark.createDataFrame(rows[:size], "doc_id long, text string").repartition(4)
        ratios = quality_rules.log_ratios(docs, docs.filter("doc_id % 4 > 1"))
        kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, ratios).filter("doc_id < 300").collect()}
        assert len(kept) == 300 and not any(kept[i] for i in range(0, 300, 4)), size
        assert all(kept[i] for i in kept if i % 4 > 1), size


def test_quality_scores_tell_prose_from_junk(spark):
    rng = np.random.default_rng(0)
    words = ["river", "stone", "Light", "under", "walking", "small", "house", "and", "the", "of."]
    def text(i):
        w = rng.choice(words, 80)
        return " ".join(w) if i % 3 else " ".join(f"{x}###" for x in w)
    rows = [(i, text(i)) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")).filter("doc_id < 400")
    scores = {r.doc_id: r.score for r in quality_model.score(docs, quality_model.fit(docs, labels)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert quality_model.keep_good(docs, quality_model.fit(docs, labels.limit(0))).count() == 602


def test_isotonic_values_never_fall():
    assert quality_model.isotonic(np.array([1.0, 0, 2, 2, 1]), np.ones(5)).tolist() == [0.5, 0.5, 5 / 3, 5 / 3, 5 / 3]


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 4097])
def test_training_order_is_a_permutation(size):
    places = sequences.permute(np.arange(size), size, key=7)
    assert sorted(places.tolist()) == list(range(size))
    assert size < 100 or places.tolist() != sequences.permute(np.arange(size), size, key=8).tolist()


def test_tokens_across_blanks_do_not_reach_other_texts():
    encoder = sequences.Encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    # Made up for this test: runs of blanks and no-break spaces are single tokens.
    for text in ["Price \u00a0 \u00a0\nNext", "a \u00a0 b", "one \u00a0 \u00a0 two", "x\n \ny \t z ", "a \u00a0b \u00a0"]:
        assert encoder.encode(text).tolist() == [*encoder.encoding.encode_ordinary(text), encoder.end], text


def test_sequences_hold_every_token_and_can_be_resumed(docs, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    stored = docs.sparkSession.createDataFrame(docs.collect(), docs.schema).coalesce(2)
    made = sequences.write_training_order(stored, tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path), 64, 3, 20).collect()
    sizes = {r.slot: r.n_tokens for r in made}
    assert sorted(sizes) == list(range(len(made))) and all(r.shard == r.slot // 20 for r in made)
    read = list(sequences.read_sequences(str(tmp_path), 0, len(made) + 5, 64, 20))
    got = Counter(t for i, ids in enumerate(read) for t in ids[:sizes[i]].tolist())
    assert got == sum((Counter([*library.encode(r.text or "", add_special_tokens=False).ids, 50256]) for r in docs.collect()),
                      Counter())
    again = list(sequences.read_sequences(str(tmp_path), 33, 3, 64, 20))
    assert [a.tolist() for a in again] == [r.tolist() for r in read[33:36]]


