"""Byte-level encoding, token alignment and ranked search against the libraries and brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationlens.llm import byte_bpe, ranked_search, token_alignment

RND = random.Random(5)
SCRAPS = ["the", " river", "Häuser", "don't", "we'LL", "  ", "\n\n", "\t", "123456", "½", "日本語", "👩‍👩‍👧", "é", "----", "a" * 9, " ", "　 ", "▁", "<|endoftext|>", "<0x41>", "<s>", "\x00", "=+=", "Ω"]
TEXTS = [None, "", " ", "a", "\n", "▁", "é", "<|endoftext|>"] + ["".join(RND.choice([" ", "", "\n"]) + RND.choice(SCRAPS) for _ in range(RND.randrange(1, 60))) for _ in range(120)]
TEXTS += ["word " * 30_000, "x" * 50_000, "日本" * 20_000] + [TEXTS[20]] * 3
#: Columns whose names operators use inside.
EXTRA = ["_id", "id", "ids", "item", "n", "pair", "found", "score"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    rows = [(3 * i, t, *(["x"] * len(EXTRA))) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in EXTRA)).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_reference_encoder(docs):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    tokens = byte_bpe.encode_texts(docs, ranks, with_offsets=True)
    rows = {r["doc_id"]: r for r in byte_bpe.decode_ids(tokens, ranks).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, ids = rows[3 * i], plain.encode_ordinary(text or "")
        assert r["ids"] == ids and r["decoded"] == (text or "").encode()
        if 0 < len(ids) < 500:
            encoded, at = (text or "").encode(), np.cumsum([0, *(len(plain.decode_single_token_bytes(t)) for t in ids)])
            assert r["starts"] == [len(encoded[: a + 1].decode(errors="ignore")) - (len(encoded[: a + 1].decode(errors="ignore")) > len(encoded[:a].decode(errors="ignore"))) for a in at[:-1]]
            assert r["ends"] == [len(encoded[:b].decode(errors="replace")) for b in at[1:]]
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_decoding_parts_with_a_split_character(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    codec = byte_bpe.ByteBpe.of(ranks)
    text = "a👩b"
    ids = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={}).encode_ordinary(text)
    assert codec.tokens.sizes[ids[1]] < 4  # the character takes more than one token
    parts = spark.createDataFrame([(1, ids[:2]), (2, ids[2:]), (3, None), (4, [])], "part int, ids array<int>")
    rows = byte_bpe.decode_ids(parts, ranks).withColumn("shown", byte_bpe.decoded_text()).orderBy("part").collect()
    assert b"".join(r["decoded"] for r in rows) == text.encode()
    assert rows[0]["shown"].startswith("a�") and rows[1]["shown"].endswith("�b")


def token_bytes():
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    numbers = {letter: byte for byte, letter in enumerate(byte_bpe.byte_letters())}
    for text in TEXTS:
        if not text:
            yield [], []
            continue
        left = [(i, bytes(numbers[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        yield (left, right) if b"".join(x for _, x in left) == b"".join(x for _, x in right) == whole else ([], [])


def test_alignment_equals_brute_force(docs, scratch):
    expected, counts = [], Counter()
    for left, right in token_bytes():
        groups, links, i, j, at_a, at_b = [[[], []]], [], 0, 0, 0, 0
        while i < len(left) or j < len(right):  # the side that is behind takes its next token
            if at_a <= at_b and at_a + at_b and at_a == at_b:
                groups.append([[], []])
            if at_a <= at_b:
                groups[-1][0].append(left[i][0])
                at_a, i = at_a + len(left[i][1]), i + 1
            else:
                groups[-1][1].append(right[j][0])
                at_b, j = at_b + len(right[j][1]), j + 1
        b, start = 0, 0
        spans = []
        for token, data in right:
            spans.append((start, start + len(data), token))
            start += len(data)
        start = 0
        for token, data in left:
            while b < len(spans) and spans[b][1] <= start:
                b += 1
            k = b
            while k < len(spans) and spans[k][0] < start + len(data):
                links.append((token, spans[k][2]))
                k += 1
            start += len(data)
        counts.update(links)
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) if left else ""
        expected.append((len(left), len(right), len(groups) if left else 0, links, shown))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    aligned = token_alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in token_alignment.alignment_scores(aligned, scratch).collect()}
    assert len(rows) == len(TEXTS) and sum(bool(e[3]) for e in expected) > 40
    for i, (n_a, n_b, n_groups, links, shown) in enumerate(expected):
        r = rows[3 * i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, n_groups, len(links)), repr(TEXTS[i])[:80]
        assert r["groups_sha256"] == (hashlib.sha256(shown.encode()).hexdigest() if shown else "")
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    shuffled = token_alignment.alignment_scores(aligned, f"{scratch}/shuffled", max_broadcast_pairs=0)
    assert {r["doc_id"]: r for r in shuffled.collect()} == rows
    whole = token_alignment.align_tokens(docs.filter("doc_id = 9"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), with_groups=True).first()
    assert len(whole["a_groups"]) == len(whole["b_groups"]) == whole["n_groups"] == 1
    assert token_alignment.alignment_scores(aligned.limit(0), f"{scratch}/none").count() == 0


def search(texts, query, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {i: Counter(terms(t)) for i, t in texts.items()}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n_texts, n_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    wanted, scores = set(terms(query)), Counter()
    for term in wanted:
        weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * sum(term in c for c in held.values()) + 1)))
        for i, c in held.items():
            if c[term]:
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * (50 + 50 * lengths[i] * n_texts // n_terms)))
    return sorted(((-s, i) for i, s in scores.items() if s > 0))[:top]


@pytest.mark.parametrize("part_terms", [200_000, 60])
def test_ranking_equals_brute_force(spark, scratch, part_terms):
    words = [f"w{i}" for i in range(200)] + ["Été", "ÉTÉ", "x1", "X1", "a_b"]
    common = ["the", "The", "of"]
    texts = {7 * i: " ".join(RND.choices(words + common * 30, k=RND.randrange(1, 150))) for i in range(500)}
    texts |= {5001: None, 5002: "", 5003: "?!", 5004: " ".join(words * 300)} | {6000 + i: "w1 w2 the" for i in range(80)}
    queries = {1: "w1 w2 The of", 2: None, 3: "!", 4: " ".join(words), 5: "unheard", 6: "été x1 the", 7: "été x1 the", 8: "the w5-w6 W7"}
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, id int, score int").repartition(5)
    items = spark.createDataFrame([(i, t, 0) for i, t in queries.items()], "item_id int, text string, place int")
    found = ranked_search.rank_texts(rows, items, scratch, top=20, part_terms=part_terms).orderBy("item_id", "rank").collect()
    expected = [(q, rank + 1, i, -s) for q, text in queries.items() for rank, (s, i) in enumerate(search(texts, text, 20))]
    assert [tuple(r) for r in found] == expected
    if part_terms > 100:
        assert ranked_search.rank_texts(rows.limit(0), items, f"{scratch}/a").count() == 0
        assert ranked_search.rank_texts(rows, items.filter("item_id in (2, 3)"), f"{scratch}/b").count() == 0
