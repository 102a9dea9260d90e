"""Aligned tokens against both tokenizer libraries. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starlens.llm import alignment
from starlens.llm.packing import read_definition

ROWS = [(1, None), (2, ""), (3, " "), (4, "a" * 5000), (5, "  x  y\n\n\tz <|endoftext|> <s> 1234567 "), (6, "中文没有空格" * 40 + " مرحبا 😀😀 é́"),
        (7, "\x00 nul"), (8, "=" * 3000 + " " * 77 + "~" * 999), (9, "a b " * 900), (9, "a b " * 900), (10, "word　wide line;\r\nnext }\r"),
        (11, "a ▁ that is no space"), (12, "don't stop 'tis the 3rd's  end"), (None, "no id, the same words as the rest"), (13, "x  "), (14, "x\r ")]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def expected(rows, model):
    one = Tokenizer.from_str(read_definition("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = alignment.byte_level_tokens(read_definition("byte_bpe_50k.json")), alignment.piece_tokens(other)
    aligned, documents = [], Counter()
    for _, text in rows:
        sides = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ((), ())
        ends = []
        for ids, own in zip(sides, tokens):
            at = [0]
            for i in ids:
                at.append(at[-1] + len(own[i]))
            ends.append(at[1:])
            if b"".join(own[i] for i in ids) != (" " + (text or "")).encode():
                sides = ((), ())
        cuts = sorted(set(ends[0]) & set(ends[1])) if sides[0] else []
        groups = [[[i for i, end in zip(ids, at) if low < end <= high] for ids, at in zip(sides, ends)]
                  for low, high in zip([0, *cuts], cuts)] if len(cuts) < 500 else list(_by_scan(sides, ends, cuts))
        links = [(a, b) for own, others in groups for a in own for b in others]
        documents.update(set(links))
        aligned.append((sides, groups, links))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for (doc_id, _), (sides, groups, links) in zip(rows, aligned):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (doc_id, len(sides[0]), len(sides[1]), len(groups), len(links), sum(documents[x] == highest[x[0]] for x in links),
               sum(documents[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else "")


def _by_scan(sides, ends, cuts):
    at = [0, 0]
    for cut in cuts:
        group = []
        for k in (0, 1):
            first = at[k]
            while at[k] < len(ends[k]) and ends[k][at[k]] <= cut:
                at[k] += 1
            group.append(list(sides[k][first:at[k]]))
        yield group


@pytest.mark.parametrize("frequent, part", [(1 << 20, 1 << 20), (4, 40)])
def test_alignment_matches_the_libraries(spark, model, monkeypatch, frequent, part):
    monkeypatch.setattr(alignment, "PART", part)
    docs = spark.createDataFrame([(i, t, "r", [1]) for i, t in ROWS], "doc_id long, text string, row string, pairs array<int>")
    found = alignment.token_alignment(docs, read_definition("byte_bpe_50k.json"), model, frequent).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(ROWS, model), key=str)


def test_large_groups_and_empty_tables(spark, model, monkeypatch):
    aligner = alignment.Aligner(read_definition("byte_bpe_50k.json"), model)
    ids = aligner.encode([t for _, t in ROWS[3:6] if t])
    plain = list(aligner.align([x for x in ids if x]))
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    for one, other in zip(plain, aligner.align([x for x in ids if x])):
        assert all((a == b).all() for a, b in zip(one[3:], other[3:]))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.token_alignment(docs, read_definition("byte_bpe_50k.json"), model).count() == 0
