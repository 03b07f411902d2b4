"""Aligned tokens of two tokenizers, compared with a walk over both token lists."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkrank.llm import alignment


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.TokenizerPair(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def walk(pair):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_bytes = {i: token for token, i in pair.a.ranks.items()}

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def align(text):
        """``(n_a, n_b, groups, links)`` by comparing the ends of the tokens one by one."""
        if not text:
            return 0, 0, "", []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if b"".join(map(b_bytes, b)) != (" " + text).encode():
            return 0, 0, "", []
        span = {}
        for side, ids, size in (("a", a, lambda i: len(a_bytes[i])), ("b", b, lambda i: len(b_bytes(i)))):
            end, span[side] = 0, []
            for i in ids:
                span[side].append((end, end := end + size(i), i))
        links = [(i, j) for s, e, i in span["a"] for t, f, j in span["b"] if s < f and t < e]
        cuts = sorted({e for _, e, _ in span["a"]} & {e for _, e, _ in span["b"]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in span[x] if start < e <= cut) for x in "ab"))
            start = cut
        return len(a), len(b), ";".join(groups), links

    return align


def texts():
    draw = random.Random(8)
    parts = ["the", "Über", "x", "  ", " ", "\n", "\t", "字", "é", "12", "'s", "...", " ", "🙂", "\x1c", "<s>", "\x00"]
    odd = [None, "", " ", "  ", "a ", " a", "a  ", "\n", "a\n b", "▁", "a ▁b", "<|endoftext|> </s>", "the the", "the the"]
    return odd + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(150)] + ["unusually long " * 1000 + "x" * 3000]


def test_alignment_equals_a_walk(spark, pair, walk):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i % 100, t, 1) for i, t in rows[:-1]], "doc_id bigint, text string, links int")
    aligned = alignment.align_tokens(docs, pair)
    rated = alignment.rate_links(aligned).collect()
    want = [(i % 100, *walk(t)) for i, t in rows[:-1]]
    docs_of = Counter(link for *_, links in want for link in set(links))
    best = defaultdict(int)
    for (a, _), n in docs_of.items():
        best[a] = max(best[a], n)
    expected = [
        (i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups,
         sum(docs_of[x] == best[x[0]] for x in links), sum(docs_of[x] for x in links))
        for i, n_a, n_b, groups, links in want
    ]
    assert sorted(tuple(r) for r in rated) == sorted(expected)


def test_links_and_long_texts(pair, walk):
    long = texts()[-1]
    found = alignment.align_texts(pair, ["a b", long[:4000], None]).to_pylist()
    for row, text in zip(found, ["a b", long[:4000], None]):
        n_a, n_b, groups, links = walk(text)
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert {(x["a"], x["b"]): x["times"] for x in row["links"]} == Counter(links)
    assert alignment.align_texts(pair, [long])["n_a"][0].as_py() > 2000


def test_no_rows(spark, pair):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.rate_links(alignment.align_tokens(docs, pair)).count() == 0
    only_null = spark.createDataFrame([(None, None)], "doc_id bigint, text string")
    assert tuple(alignment.rate_links(alignment.align_tokens(only_null, pair)).first()) == (None, 0, 0, 0, 0, "", 0, 0)
