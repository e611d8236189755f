"""Fingerprints, tokens, languages and likelihoods against plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from made_up_texts import sentence
from pyspark.sql import functions as F

from demografia.llm import byte_bpe, components, language, language_model, simhash, winnowing

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def words_of(text):
    return [w for w in SPACE.split(ascii_lower(text or "")) if w]


def plain_fingerprint(text):
    words = words_of(text)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """prints: doc_id to fingerprint."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups(odd_docs, odd_rows):
    expected = {i: plain_fingerprint(text) for i, text, *_ in odd_rows}
    groups = plain_components(expected, 3)
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        assert row.fingerprint == f"{expected[row.doc_id]:016x}"
        assert row.component_id == groups[row.doc_id]


def test_close_fingerprints_are_connected(spark):
    """Chains, clusters and lone values, compared with all pairs."""
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values |= {0, 1, (1 << 64) - 1, (1 << 64) - 2}
    prints = dict(enumerate(sorted(values, key=lambda v: v * 7919 % 1009)))
    table = spark.createDataFrame(
        [(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()], "print long, node long"
    )
    for bits in (0, 1, 3):
        links = simhash.near_links(table, bits)
        found = {r.node: r.component for r in components.connected_components(links).collect()}
        assert {i: found.get(i, i) for i in prints} == plain_components(prints, bits)


def test_many_node_pairs_are_followed_in_parts(monkeypatch):
    values = np.array(sorted({x * 2654435761 % (1 << 20) for x in range(3000)}), dtype=np.uint64)
    whole = simhash.trie_links(values, 16, 2)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    assert (simhash.trie_links(values, 16, 2) == whole).all()


def test_components_of_a_long_chain(spark):
    pairs = [(i + 1, i) for i in range(0, 200)] + [(500, 501), (7, 7)]
    random.Random(1).shuffle(pairs)
    links = spark.createDataFrame(pairs, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_winnowing_keeps_the_rightmost_smallest_hash():
    text = sentence(3, 200) + "abab" * 60
    hashes = winnowing.gram_hashes(text).tolist()
    expected = []
    for start in range(len(hashes) - winnowing.WINDOW + 1):
        window = hashes[start : start + winnowing.WINDOW]
        place = start + max(i for i, h in enumerate(window) if h == min(window))
        if not expected or expected[-1] != place:
            expected.append(place)
    kept, places = winnowing.winnow(text)
    assert places.tolist() == expected
    assert kept.tolist() == [hashes[i] for i in expected]


def test_shared_passages_share_a_hash():
    passage = sentence(4, 40)[: winnowing.GRAM + winnowing.WINDOW - 1]
    a = winnowing.hash_set(sentence(5, 50) + passage + sentence(6, 50))
    b = winnowing.hash_set(sentence(7, 33) + passage)
    assert len(np.intersect1d(a, b))


def test_every_shared_passage_of_95_characters_is_found():
    for i in range(100):
        passage = sentence(1000 + i, 40)[:95]
        a = winnowing.hash_set(sentence(2000 + i, 50) + passage + sentence(3000 + i, 50))
        b = winnowing.hash_set(sentence(4000 + i, 50) + passage + sentence(5000 + i, 50))
        assert len(np.intersect1d(a, b))


def test_documents_are_compared_with_edits(odd_rows, spark):
    rows = [(i, text) for i, text, *_ in odd_rows[:-1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in winnowing.compare_with_edits(docs).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == winnowing.as_hex(winnowing.hash_set(text))
        assert row.edited_fingerprint == winnowing.as_hex(winnowing.hash_set(edited))
        own, other = winnowing.hash_set(text), winnowing.hash_set(following)
        assert row.near_next == pytest.approx(winnowing.likeness(own, other))
    kept = winnowing.fingerprint_documents(docs).filter("doc_id = 77").first()
    assert kept.positions == winnowing.winnow(rows[11][1])[1].tolist()
    assert winnowing.compare_with_edits(docs.limit(0)).count() == 0
    assert winnowing.compare_with_edits(docs.filter("doc_id = 77")).first().near_next == 1


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})


def test_tokens_equal_the_library(odd_docs, ranks, library):
    ids = byte_bpe.encoded(F.col("text"), ranks)
    both = byte_bpe.encoded_and_verified(F.col("text"), ranks)
    table = odd_docs.select("text", ids.alias("ids"), both.alias("both")).select(
        "text", "ids", "both", byte_bpe.decoded(F.col("ids"), ranks).alias("back")
    )
    for row in table.collect():
        expected = library.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected
        assert row.back == (row.text or "").encode()
        assert row.both.ids == row.ids
        assert row.both.decoded_sha256 == hashlib.sha256(row.back).hexdigest()


def test_random_pieces_are_merged_exactly(ranks, library):
    bpe = byte_bpe.vocabulary(ranks)
    rng = random.Random(3)
    alphabets = ["ab", "etaoin", "01 ", "éèü", "日本語の", "-=_*", " \n\t", "'st re"]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(1, 40)))
        text += rng.choice(alphabets)[0] * rng.randrange(200)
        ids = np.frombuffer(bpe.encode(text), dtype="<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()


def made_up_text(letters, rng):
    """Invented words; the languages of this test differ in their letters only."""
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60)))


def test_languages_held_out(spark):
    rng = random.Random(2)
    letters = {"aa": "aeioutnsr", "bb": "aeioutnslé", "cc": "aeiouklmpß"}
    rows = [(i, made_up_text(letters[x], rng), x) for i, x in enumerate(list(letters) * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id % 5 != 0"), sample=80)
    found = docs.filter("doc_id % 5 = 0").select("lang", language.language(F.col("text"), model).alias("f"))
    rows = found.collect()
    assert sum(r.lang == r.f.lang for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.f.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(odd_docs, odd_rows):
    model = language.train(odd_docs)
    found = odd_docs.select("doc_id", language.language(F.col("text"), model).alias("f")).collect()
    texts = {r[0]: r[1] or "" for r in odd_rows}
    assert len(found) == len(odd_rows)
    for row in found:
        assert row.f.lang == ("en" if any(c.isalpha() for c in texts[row.doc_id]) else "und")
    numerals = odd_docs.select(language.language(F.lit("½ ² ①"), model).alias("f")).first()
    assert (numerals.f.lang, numerals.f.letter) == ("und", False)
    untrained = language.train(odd_docs.limit(0))
    assert odd_docs.select(language.language(F.col("text"), untrained)["lang"]).distinct().count() == 1


def test_base_scores(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)  # other counts are joined
    learned = [text for i, text, *_ in odd_rows if i % 2 == 0]
    counts = Counter(w for text in learned for w in [*words_of(text), ""])
    total, distinct = sum(counts.values()), len(counts)
    texts = {r[0]: r[1] for r in odd_rows}
    found = language_model.score_documents(odd_docs, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        tokens = [*words_of(texts[row.doc_id]), ""]
        assert row.held_out == (row.doc_id % 2 == 1)
        assert row.n_tokens == len(tokens)
        assert row.n_known == sum(counts[w] > 0 for w in tokens)
        assert row.train_tokens == total
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_scores_are_those_of_a_plain_loop_and_probabilities_add_up(odd_docs, odd_rows, monkeypatch):
    for name, value in {"FREQUENT": 12, "MIN_COUNT": 3, "CONTEXTS": 8}.items():
        monkeypatch.setattr(language_model, name, value)
    learn = F.col("doc_id") % 2 == 0
    unlisted, _, _, tables = language_model.train(odd_docs.filter(learn))
    counts = {w: round(10 ** tables.logs[i]) - 1 for w, i in tables.number.items()}
    vectors = {w: tables.target[i] for w, i in tables.number.items() if i < len(tables.target)}
    for row in unlisted.collect():
        word = row.word.encode()
        counts[word] = row["count"]
        if row.vector is not None:
            vectors[word] = np.array(row.vector)
    assert set(vectors) == {w for w, n in counts.items() if n >= 3}
    assert len(vectors) > len(tables.target)  # some words with a vector are joined

    def log_probability(word: bytes, context: int) -> float:
        if word in vectors:
            return (tables.context[context] @ vectors[word] - tables.norm[context]) / math.log(10)
        return tables.rest[context] + math.log10(counts.get(word, 0) + 1)

    for context in range(8):
        words = [*counts, b"a word never seen"]
        assert sum(10 ** log_probability(w, context) for w in words) == pytest.approx(1, abs=1e-4)
    texts = {r[0]: r[1] for r in odd_rows}
    for row in language_model.score_documents(odd_docs, learn).collect():
        words = language_model.tokens(texts[row.doc_id])
        score = 0.0
        for before, word in zip([words[-1], *words], words):
            context = tables.kind[tables.number[before]] if before in tables.number else 0
            score += log_probability(word, context)
        assert row.score == pytest.approx(score, rel=1e-3)


def test_model_beats_word_counts_on_held_out_texts(spark):
    """Words of this made-up language follow each other in a fixed pattern."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        words = [int(rng.integers(50))]
        while len(words) < 200:
            words.append((words[-1] * 3 + int(rng.integers(4))) % 50)
        rows.append((i, " ".join(f"w{w}" for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 2 == 0).filter("held_out").collect()
    assert len(found) == 150
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_scores_with_nothing_to_learn_from(odd_docs, odd_rows):
    found = language_model.score_documents(odd_docs, F.lit(False)).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        assert row.held_out and row.n_known == row.train_tokens == 0
        assert row.base_score == 0
        assert row.score == pytest.approx(0, abs=1e-6)


def test_empty_tables(no_docs, ranks):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0
    assert no_docs.select(byte_bpe.encoded(F.col("text"), ranks)).count() == 0
