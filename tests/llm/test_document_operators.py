"""Document operators against brute force and the tokenizer libraries. All texts are made up for the tests."""

import os
import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlens.session import checkpoint_dir
from starlens.llm import (byte_pairs, language, licences, near_duplicates, packing, pieces, prob_minhash, quality,
                          repeated_text, spot_signatures, token_counts, url_filters)

SCHEMA = "doc_id long, text string, lang string, words string, kept string, found string, bucket string"
VOWELS = {"en": "aeiou", "fr": "éèàùô"}


def sentence(rng, n, vowels="aeiou"):
    return " ".join("".join(rng.choice("bdfklmnprst") + rng.choice(vowels) for _ in range(rng.randint(1, 4))) for _ in range(n))


def texts():
    rng = random.Random(5)
    base, shared = sentence(rng, 200), sentence(rng, 90)
    near = base.split()
    near[50] = "changed"
    return [None, "", "   \n ", "word", "&&& !!! 123", base, base, " ".join(near), "a " * 3000, base.upper(),
            sentence(rng, 40) + " " + shared + " " + sentence(rng, 30), shared + "\nSame line\nSame line\n" + sentence(rng, 20),
            "The tail  of\tthe <|endoftext|> İ́ text's end 中文 😀.", sentence(rng, 20000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under columns whose names the operators use inside, one row without id and one repeated."""
    rows = [(i, t, "xx", "w", "k", "f", "b") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id at all", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_brute_force(docs, no_docs):
    ratios = quality.train_ratios(docs, docs.where("doc_id IN (5, 7)").select("doc_id"), 64)
    rows = quality.judge_quality(docs, ratios).collect()
    assert len(rows) == docs.count() and quality.judge_quality(no_docs, ratios).count() == 0
    for r in rows:
        text = r.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.train_ratios(no_docs, no_docs, 8) == [0.0] * 8


def test_quality_prefers_what_resembles_trusted_text(spark):
    rng = random.Random(2)
    words = sentence(rng, 12).split()
    rows = [(i, " ".join(rng.choices(words, k=80)) if i % 3 else " | ".join(rng.choices(words, k=80)).upper()) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality.train_ratios(docs, docs.where("doc_id % 3 > 0 AND doc_id < 60").select("doc_id"))
    kept = {r.document.doc_id: r.kept for r in quality.judge_quality(docs, ratios).where("document.doc_id >= 60").collect()}
    assert all(kept[i] == (i % 3 > 0) for i in kept)


def test_language_is_learned_and_odd_texts_are_undetermined(spark, docs, no_docs):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40, VOWELS[k]), k) for i, k in enumerate(["en", "fr"] * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = language.is_held_out(F.col("doc_id"))
    langs, net = language.train_language_model(labelled.where(~held_out))
    found = labelled.where(held_out).select("lang", language.predict_language(F.col("text"), langs, net).alias("f")).collect()
    assert langs == ["en", "fr"] and found and all(r.lang == r.f.lang_pred and 0.5 < r.f.score <= 1 for r in found)
    odd = docs.select("text", language.predict_language(F.col("text"), langs, net).alias("f")).collect()
    assert all((r.f.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    assert language.train_language_model(no_docs) == ([], None)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_classes(rows):
    sets = {i: shingle_set(text) for i, text in rows.items()}
    expected = {i: i for i in rows}
    for i in sorted(rows):
        for j in sorted(rows):
            a, b = sets[i], sets[j]
            if i < j and (a == b or len(a & b) >= 0.8 * len(a | b)):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = {k: new if v == old else v for k, v in expected.items()}
    return expected


def test_near_duplicate_classes_match_brute_force(spark, docs, no_docs):
    rows = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == brute_force_classes(rows)
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_copies_that_drift_from_a_common_text_match_brute_force(spark):
    rng = random.Random(11)
    base, rows = sentence(rng, 150).split(), {}
    for i in range(160):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(0, 14)):
            words[at] = sentence(rng, 1)
        rows[i] = " ".join(words[:150 - rng.randint(0, 3)])
        if i % 8 == 7:
            words[5] = sentence(rng, 1)
            rows[1000 + i] = " ".join(words)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    expected = brute_force_classes(rows)
    assert 5 < len(set(expected.values())) < 150
    assert found == expected


def test_repeated_rows_and_rows_without_id_keep_one_text(spark):
    rng = random.Random(12)
    one, two, three, alone = (sentence(rng, 120) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (9, three), (7, three), (4, alone), (4, sentence(rng, 120))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.near_dedup(spark, docs, "")
    assert left.columns == docs.columns
    wanted = Counter([(1, one), (None, two), (7, three), *rows[-2:]])
    assert Counter((r.doc_id, r.text) for r in left.collect()) == wanted
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.repeated_passages(spark, left, "").collect()) == wanted


def test_sketch_agreement_estimates_weighted_likeness():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.where(np.arange(300) < 100, 3.0, 1.0)
    one, two = slice(0, 240), slice(60, 300)
    sketches = prob_minhash.sketch_sets(np.repeat([0, 1], 240), np.concatenate([elements[one], elements[two]]),
                                        np.concatenate([weights[one], weights[two]]), 2, 4096)
    a, b = np.zeros((2, 300))
    a[one], b[two] = weights[one], weights[two]
    both = (a > 0) & (b > 0)
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in np.flatnonzero(both))
    assert abs((sketches[0] == sketches[1]).mean() - exact) < 5 * math.sqrt(exact * (1 - exact) / 4096)


@pytest.mark.parametrize("length", [24, 150])
def test_repeated_strings_are_removed(docs, no_docs, length):
    rows = [r for r in docs.collect() if len(r.text or "") < 20000]
    small = docs.where("length(coalesce(text, '')) < 20000")
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    found = {(r.doc_id, r.kept_sha256): r for r in repeated_text.remove_repeats(small, length).collect()}
    removed = 0
    for r, text in zip(rows, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        if gone.any():
            kept = bytes(np.frombuffer(text, np.uint8)[~gone])
            got = found[r.doc_id, hashlib.sha256(kept).hexdigest()]
            assert (got.kept, got.n_removed) == (kept, gone.sum())
            assert got.n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
            removed += 1
    assert removed >= len(found) > 3
    assert repeated_text.remove_repeats(no_docs, length).count() == 0


def test_packing_places_every_id_once(docs, no_docs):
    definition = packing.read_definition("word_bpe_49k.json")
    tokenizer = pieces.load_tokenizer(definition)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), definition, 256).collect()
    wanted = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    placed = {i: [None] * len(ids) for i, ids in wanted.items()}
    sequences = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) > 0 and placed[r.doc_id][r.start:r.start + r.length] == [None] * r.length
        placed[r.doc_id][r.start:r.start + r.length] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert placed == wanted
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack_documents(no_docs, definition).count() == 0


def test_even_windows_are_nearly_equal():
    sizes = [random.Random(4).randint(1, 500) for _ in range(200)]
    windows = packing.even_windows(sizes, 10)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(200)) and max(sums) - min(sums) < 25


def test_token_counts_match_the_library(docs, no_docs):
    definition = packing.read_definition("byte_bpe_50k.json")
    tokenizer = pieces.load_tokenizer(definition)
    rows = token_counts.count_tokens(docs, definition, 100).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
                for r in docs.collect()]
    key = lambda t: (t[0] is None, t)
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in rows), key=key) == sorted(expected, key=key)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.count_tokens(no_docs, definition).count() == 0


def test_encoding_matches_the_library_and_decodes(docs, no_docs):
    import tiktoken

    definition = packing.read_definition("byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.load_ranks(definition), special_tokens={})
    rows = byte_pairs.encode_documents(docs, definition, 5).collect()
    found = Counter((r.doc_id, np.frombuffer(r.ids, "<u4").tobytes(), bytes(r.decoded)) for r in rows)
    assert found == Counter((r.doc_id, np.array(encoding.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode())
                            for r in docs.collect())
    assert byte_pairs.encode_documents(no_docs, definition, 5).count() == 0


def test_licence_notices_are_found_in_any_case_and_punctuation(spark, no_docs):
    rows = [(1, "Intro\nreleased under the mit license\nmore"), (2, "Licensed under CC BY 4.0"), (3, None), (4, ""),
            (5, "We once read about a licence of the apache kind."), (None, "All rights reserved."),
            (6, "text\n\nLicensed under the Apache\nLicense, Version 2.0.\n\ntext")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "CC-BY-4.0"), (None, "all-rights-reserved"), (6, "Apache-2.0")}
    assert licences.find_licences(no_docs).count() == 0


def test_licences_are_found_inside_lines_and_as_full_texts(spark):
    folder = Path(licences.__file__).with_name("licence_texts")
    texts = {f.stem: f.read_text(encoding="utf-8") for f in folder.glob("*.txt")}
    names = sorted(texts)
    notices = [("Copyright 2024 Example Inc. All rights reserved.", "all-rights-reserved"),
               ("The code on this page is released under the MIT License.", "MIT"),
               ("It is licensed under the GNU General Public License version 3 and was first published here.", "GPL-3.0"),
               ("Permission to enter the software fair is granted free of charge to any person.", None)]
    rows = [*((i, texts[name]) for i, name in enumerate(names)), *((100 + i, text) for i, (text, _) in enumerate(notices)),
            (200, texts["MIT"].split("\n\n")[0])]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "licence").distinct()
    assert {tuple(r) for r in found.collect()} == {*enumerate(names), *((100 + i, name) for i, (_, name) in enumerate(notices) if name),
                                                   (200, "MIT")}
    single = licences.find_licences(spark.createDataFrame([(1, "Copyleft"), (2, "so copyleft it is")], "doc_id long, text string"),
                                    [("copyleft", "Copyleft")])
    assert {r.doc_id for r in single.collect()} == {1, 2}


def test_similar_fingerprints_match_brute_force(docs, no_docs):
    signed = docs.where("doc_id IS NOT NULL").select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).distinct()
    sets = {}
    for r in signed.orderBy("doc_id").collect():
        sets.setdefault(frozenset(r.s), r.doc_id)
    expected = {(min(i, j), max(i, j)) for a, i in sets.items() for b, j in sets.items() if i < j and len(a & b) >= 0.5 * len(a | b)}
    found = {(r.one_id, r.other_id) for r in spot_signatures.similar_pairs(docs, 0.5).collect()}
    assert found == expected and spot_signatures.similar_pairs(no_docs).count() == 0


def test_edited_text_takes_the_start_of_the_next_document(docs, no_docs):
    rows = sorted({(r.doc_id, r.text or "") for r in docs.where("doc_id IS NOT NULL").collect()}, reverse=True)
    found = {r.doc_id: r for r in spot_signatures.edited_fingerprints(
        docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    assert found[5].fingerprint == found[6].fingerprint
    assert spot_signatures.edited_fingerprints(no_docs).count() == 0


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    entries = [("Example.com", "block", "2024-02-01"), ("example.com", "unlist", "2024-06-01"), ("a.example.com", "allow", "2024-03-01"),
               ("b.org/x", "block", "2024-01-01"), (None, "block", "2024-01-01"), ("c.net", "block", None)]
    seen = [(1, "http://www.example.com/p", "2024-01-31"), (2, "https://u@WWW.example.com:80/p", "2024-02-01"),
            (3, "http://a.example.com", "2024-04-01"), (4, "http://example.com", "2024-06-01"), (5, "http://b.org/x/y?z", "2025-01-01"),
            (6, "http://b.org/xy", "2025-01-01"), (7, None, "2024-03-01"), (8, "http://example.com", None), (None, "http://c.net", "2024-05-01")]
    when = lambda df, c: df.withColumn(c, F.col(c).cast("timestamp"))
    log = when(spark.createDataFrame(entries, "target string, action string, listed_at string"), "listed_at")
    captures = when(spark.createDataFrame([*seen, seen[1]], "page_id long, url string, fetched_at string"), "fetched_at")
    found = {r.page_id: (r.action, r.target) for r in url_filters.judge_captures(captures, log).collect()}
    assert found == {1: ("allow", None), 2: ("block", "example.com"), 3: ("allow", "a.example.com"), 4: ("allow", None),
                     5: ("block", "b.org/x"), 6: ("allow", None), 7: ("allow", None), 8: ("allow", None), None: ("allow", None)}
    assert url_filters.judge_captures(captures.limit(0), log).count() == 0


def test_listed_paths_match_in_any_case_and_depth(spark):
    entries = [("b.org/Users", "block"), ("b.org/users/1/Public/", "allow"), ("https://c.net:443/a/b?Id=7#top", "block"), ("", "block")]
    seen = [(1, "http://b.org/Users/1"), (2, "http://b.org/users/1/public/x"), (3, "http://b.org/users/1/publicity"),
            (4, "http://c.net/A/b?id=7"), (5, "http://c.net/a/b?id=8"), (6, "http://c.net/a/b"), (7, "http://b.org//USERS/")]
    when = F.lit("2024-01-01").cast("timestamp")
    log = spark.createDataFrame(entries, "target string, action string").withColumn("listed_at", when)
    captures = spark.createDataFrame(seen, "page_id long, url string").withColumn("fetched_at", when)
    found = {r.page_id: (r.action, r.target) for r in url_filters.judge_captures(captures, log).collect()}
    users, public = ("block", "b.org/users"), ("allow", "b.org/users/1/public")
    assert found == {1: users, 2: public, 3: users, 4: ("block", "c.net/a/b?id=7"), 5: ("allow", None), 6: ("allow", None), 7: users}


def test_repeats_across_slices_of_a_long_text(spark):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefgh ", k=3 * repeated_text.PART))
    edge = repeated_text.PART - 500
    rows = [(1, text), (2, "BEFORE" + text[edge:edge + 1000] + "AFTER"), (3, text[-900:])]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, r.kept_text) for r in found} == {
        1: (1900, 2, text[:edge] + text[edge + 1000:-900]), 2: (1000, 1, "BEFOREAFTER"), 3: (900, 1, "")}


def test_tables_of_all_blocks_do_not_outlive_their_pass(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(900))
    rows = spark.createDataFrame([(1, text), (2, "x" + text)], "doc_id long, text string")
    found = repeated_text.remove_repeats(rows, 100)
    folder = checkpoint_dir(spark).removeprefix("file:")
    left = {name.rsplit("-", 1)[0] for name in os.listdir(folder)}
    assert not left & {"windows", "digits", "shared-digits", "wholes"}
    assert {r.doc_id for r in found.collect()} == {1, 2}
