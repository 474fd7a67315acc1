"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlens.llm import (
    language_crf,
    quality_divergence,
    quality_model,
    queries,
    repeated_passages,
    shingle_join,
    surrogates,
    template_leaks,
    token_files,
    warc_archive,
    window_packing,
)

WORDS = r"[^\x20\x09-\x0D]+"
RND = random.Random(4)


def words_of(text):
    return re.findall(WORDS, text or "")


def prose(n, prefix="w", kinds=400):
    return " ".join(f"{prefix}{RND.randrange(kinds)}" for _ in range(n))


PASSAGES = [prose(n, "p", 10**6) for n in (34, 35, 36, 52, 53, 90)]
BASE = prose(150, "h", 10**6).split()


def edited(words, times):
    words = list(words)
    for _ in range(times):
        words[RND.randrange(len(words))] = f"e{RND.randrange(10**6)}"
    return " ".join(words)


TEXTS = [None, "", " \n\t ", "a", "A b", "a B", "a b c d e", "é ", " x", "a " * 60, "one line\none line\n\nother", "　  \n x", "日本語 テキスト", "<|endoftext|> don't"]
TEXTS += [f"{prose(RND.randrange(50))}  {RND.choice(PASSAGES)}\n{prose(RND.randrange(50))}" for _ in range(40)]
TEXTS += [edited(BASE, RND.choice([0, 1, 2, 3, 4, 5, 6])) for _ in range(80)]
TEXTS += [prose(30_000)]
#: Columns whose names operators use inside.
EXTRA = ["id", "_text", "n_words", "keys", "item", "slice", "score", "entities", "lang"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    rows = [(10 * i, t, *(["x"] * len(EXTRA))) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in EXTRA)).repartition(4).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def all_ids(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return {10 * i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(TEXTS)}


def test_token_files_with_special_tokens_and_text_ids(spark, tokenizer, scratch):
    """The string of a special token gets the id that the tokenizer gives it."""
    plain = Tokenizer.from_file(tokenizer)
    texts = {"a": "one <|endoftext|> two", "b": "<|endoftext|><|endoftext|>", "c": "<|endof", "d": "text|>", "e": None}
    spark.createDataFrame(list(texts.items()), "doc_id string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.token_archive(spark, scratch).collect()}
    want = {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    assert {k: (r["n_tokens"], r["ids_crc32"]) for k, r in found.items()} == {k: (len(v), zlib.crc32(v.tobytes())) for k, v in want.items()}
    assert 50256 in want["a"]


def test_repeated_page_rows_get_one_record_each(spark, scratch):
    rows = [(2, "http://b", "x" * 200)] * 2 + [(1, "http://a", "x" * 200)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc_archive.read_records(warc_archive.write_archives(pages, f"{scratch}/a", f"{scratch}/w"), f"{scratch}/a")
    assert sorted((r["page_id"], r["record_type"]) for r in found.collect()) == [("1", "response")] * 2 + [("2", "revisit")] * 2


def test_divergence_statistics(docs, scratch):
    rows = {r["doc_id"]: r for r in quality_divergence.filter_by_divergence(docs, f"{scratch}/a").collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, lines, r = words_of(text), [x for x in (text or "").split("\n") if words_of(x)], rows[10 * i]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words)) and not (r["base_failed"] and r["kept"])
    assert quality_divergence.filter_by_divergence(docs.limit(0), f"{scratch}/b").count() == 0


def test_divergence_rejects_symbol_noise(spark, scratch):
    common = "the of and to a in is it that was for on are as with his they at".split()
    good = [" ".join(RND.choice(common + ["river", "stone", "garden"]) + RND.choice(["", "", "", "."]) for _ in range(200)) for _ in range(60)]
    noise = [" ".join(RND.choice(["river", "stone", "garden", "xq"]) + "$$$" for _ in range(200)) + prose(9) for _ in range(5)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + noise)], "doc_id long, text string, lang string")
    result = quality_divergence.filter_by_divergence(rows, f"{scratch}/a", max_repeat_percent=1000).collect()
    assert {r["doc_id"] for r in result if not r["kept"]} == set(range(60, 65))


def test_divergence_keeps_prose_in_other_scripts(spark, scratch):
    words = "река камень сад дорога вечером тихо идёт человек домой через старый мост".split()
    texts = [" ".join(RND.choice(words) for _ in range(80)) + "." for _ in range(30)]
    english = [" ".join(RND.choice("the of and to a in is it that was river stone".split()) for _ in range(80)) for _ in range(30)]
    rows = [(t, "ru") for t in texts] + [(texts[0], "bg")] + [(t, "en") for t in english] + [("$%& " * 80, "ru")]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    result = quality_divergence.filter_by_divergence(rows, scratch, max_repeat_percent=1000).collect()
    assert [r["doc_id"] for r in result if not r["kept"]] == [61]


def test_forward_backward_equals_a_plain_recursion():
    rng = np.random.default_rng(0)
    bounds, emissions, transitions = np.array([0, 70, 70, 71, 200]), rng.random((200, 3)) + 0.01, rng.random((3, 3)) + 0.05
    alpha, beta = language_crf.forward_backward(emissions, bounds, transitions)
    found = alpha * beta / (alpha * beta).sum(axis=1, keepdims=True)
    for lo, hi in zip(bounds, bounds[1:]):
        forward, state = [], np.ones(3) / 3
        for t in range(lo, hi):
            state = (state @ transitions) * emissions[t]
            state /= state.sum()
            forward.append(state)
        back = np.ones(3)
        for t in range(hi - 1, lo - 1, -1):
            both = forward[t - lo] * back
            assert np.allclose(found[t], both / both.sum())
            back = transitions @ (emissions[t] * back)
            back /= back.sum()


def test_languages_on_held_out_and_mixed_texts(spark, docs, sf_mid):
    corpus = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_crf.learn_languages(corpus, ~F.col("held_out"), per_label=60)
    rows = language_crf.label_languages(corpus, model, keep=("doc_id", "held_out", "lang")).filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    parts = {lang: corpus.filter((F.col("lang") == lang) & (F.col("n_chars") > 600)).first()["text"].split()[:60] for lang in ("en", "de")}
    mixed = spark.createDataFrame([(1, " ".join(parts["en"] + parts["de"]))], "doc_id long, text string")
    spans = language_crf.label_languages(mixed, model).first()["spans"]
    assert {"en", "de"} <= {s["lang"] for s in spans} and sum(s["n_words"] for s in spans) == 120
    odd = {r["doc_id"]: r for r in language_crf.label_languages(docs, model).collect()}
    assert len(odd) == len(TEXTS) and [odd[i]["lang_pred"] for i in (0, 10, 20)] == ["und"] * 3 and odd[120]["lang_pred"] != "und"
    assert {r["lang_pred"] for r in language_crf.label_languages(docs, None).collect()} == {"und"}


def test_quality_on_held_out_texts(spark, docs, sf_mid):
    corpus = spark.read.parquet(f"{sf_mid}/documents.parquet").join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.learn_quality(corpus, ~held_out)
    rows = quality_model.score_quality(corpus.filter(held_out), model, keep=("doc_id", "quality")).collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.93
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(docs, model, keep=("doc_id", "text", "id")).collect())
    assert {r["score"] for r in quality_model.score_quality(docs, None).collect()} == {0.5}


def test_machine_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    size = (1 << quality_model.BUCKET_BITS) + quality_model.N_STRUCTURE
    f = quality_model.Features(np.array([0, 0, 0]), np.array([3, 9, 70]), rng.random(3), rng.random((1, quality_model.N_STRUCTURE)))
    zero, one = np.zeros(quality_model.N_STRUCTURE), np.ones(quality_model.N_STRUCTURE)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(0, 0.2, (size, 8)), zero, one)
    at = np.concatenate([f.buckets, np.arange(1 << quality_model.BUCKET_BITS, size)])
    x = np.concatenate([f.values, f.structure[0]])
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(x)) for j in range(i))
    assert np.isclose(model._raw(f)[0][0], 0.3 + model.linear[at] @ x + pairs)


def test_token_files_round_trip(spark, docs, tokenizer, scratch):
    ids = all_ids(tokenizer)
    index = token_files.write_token_files(docs, tokenizer, f"{scratch}/f", f"{scratch}/w")
    rows = token_files.id_digests(token_files.read_token_files(spark, f"{scratch}/f", index)).collect()
    start = 0
    for r in sorted(rows):
        assert tuple(r)[1:] == (start, len(ids[r[0]]), zlib.crc32(ids[r[0]].tobytes()))
        start += len(ids[r[0]])
    assert len(rows) == len(TEXTS)
    index = token_files.write_token_files(docs.limit(0), tokenizer, f"{scratch}/f0", f"{scratch}/w0")
    assert token_files.read_token_files(spark, f"{scratch}/f0", index).count() == 0


def test_packing_holds_every_id_once(docs, tokenizer):
    ids, pieces, windows = all_ids(tokenizer), defaultdict(list), defaultdict(list)
    for r in window_packing.pack_texts(docs, tokenizer, with_ids=True).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4
    assert {i: b"".join(p for _, p in sorted(own)) for i, own in pieces.items()} == {i: x.tobytes() for i, x in ids.items()}
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(2).integers(1, 3000, 400)
    _, _, size, window, _ = window_packing.pack_group(lengths, 1024)
    sums = np.bincount(window, size)
    assert sums.max() <= 1024 and sums.sum() == lengths.sum() and sums.sum() > 0.98 * 1024 * len(sums)


@pytest.mark.parametrize("chunk", [4_000_000, 3_000])
def test_similar_texts_equal_brute_force(docs, scratch, chunk):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[10 * i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = shingle_join.similar_texts(docs, scratch, chunk_shingles=chunk).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {i: (len(s), component[i]) for i, s in sets.items()}
    if chunk > 10_000:
        assert shingle_join.similar_texts(docs.limit(0), f"{scratch}/none").count() == 0


def test_similar_texts_in_a_group_of_many_short_ones(spark, scratch):
    rows = spark.range(17_000).selectExpr("id as doc_id", "concat('a b c d e f g h i j k l m n o p q r s t u v w x ', id) as text")
    assert shingle_join.similar_texts(rows, scratch).filter("component_id <> 0").count() == 0


def test_archives_round_trip(spark, scratch):
    html = [None, "", "short", "short", "x" * 100, "x" * 100, "x" * 100, "é" * 60, "y" * 50_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i}\r\nX: 1", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, _page string")
    index = warc_archive.write_archives(pages, f"{scratch}/a", f"{scratch}/w")
    rows = {int(r["page_id"]): r for r in warc_archive.read_records(index, f"{scratch}/a").collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), rows[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "4") if i in (5, 6) else ("response", None))
        assert r["payload"] == (None if i in (5, 6) else payload)
    one = index.filter(F.col("url").startswith("http://a/8"))
    assert [r["page_id"] for r in warc_archive.read_records(one, f"{scratch}/a").collect()] == ["8"]
    empty = warc_archive.write_archives(pages.limit(0), f"{scratch}/b", f"{scratch}/w0")
    assert warc_archive.read_records(empty, f"{scratch}/b").count() == 0


def test_a_damaged_payload_is_an_error(spark, scratch):
    index = warc_archive.write_archives(spark.createDataFrame([(1, "http://a", "x" * 50)], "page_id long, url string, html string"), f"{scratch}/a", f"{scratch}/w")
    name = index.first()["archive"]
    # a record whose payload was changed for the test after its digest was taken
    record = zlib.compress(warc_archive._record("1", "http://a", b"y" * 50, hashlib.sha256(b"x" * 50).hexdigest(), None), wbits=31)
    with open(f"{scratch}/a/{name}", "wb") as out:
        out.write(record)
    with pytest.raises(Exception, match="does not match its header"):
        warc_archive.read_records(index.withColumn("length", F.lit(len(record)).cast("long")), f"{scratch}/a").collect()


def test_repeats_equal_brute_force(docs, scratch):
    counts = Counter(tuple(w[k : k + 35]) for w in map(words_of, TEXTS) for k in range(len(w) - 34))
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, scratch, with_text=True).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, r = words_of(text), rows[10 * i]
        gone = {k + j for k in range(len(words) - 34) if counts[tuple(words[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"], r["kept_text"]) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    assert repeated_passages.remove_repeats(docs.limit(0), f"{scratch}/none").count() == 0


def test_leaks_with_other_names_and_numbers(spark, docs, scratch):
    question = "Tom has 3 apples and buys 5 km of rope, then Tom gives 3 apples away to his friend."
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (4, "one two three four five six seven eight."), (4, "")], "item_id long, text string")
    found = question.replace("Tom", "Ann").replace("3", "7").replace("5 km", "9 miles")
    texts = [found, found.replace("then Ann", "then Bob"), f"x {question}\ny", None, "", "zero one two three four five six seven eight nine", "one two three four five six seven"]
    texts += ["w " * i + found[:58] for i in range(8)]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, item int, hash int")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in template_leaks.find_leaks(rows, items, f"{scratch}/a").collect()}
    assert got == {(0, 1): False, (2, 1): True, (5, 4): True} | {(i, 1): False for i in range(7, 15)}
    assert template_leaks.find_leaks(docs, items.limit(0), f"{scratch}/b").count() == 0
    assert template_leaks.find_leaks(docs.limit(0), items, f"{scratch}/c").count() == 0


def leaked(spark, scratch, item, texts):
    """Positions of the texts that contain ``item``, and whether it stands there word for word."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r["doc_id"]: r["verbatim"] for r in template_leaks.find_leaks(rows, items, scratch).collect()}


def test_leak_of_a_first_sentence_before_another_capital(spark, scratch):
    first = "The farmer sells eggs at the market every morning for two coins a piece."
    assert leaked(spark, scratch, f"{first} The rest is eaten at home.", [f"{first} That was long ago.", first[:60]]) == {0: True}


def test_leak_of_an_item_full_of_names_and_numbers(spark, scratch):
    item = "Anna, Ben, Carl, Dora and Emil have 3, 5, 7, 9 and 11 coins"
    texts = [f"so {item} now", item.replace("Anna", "Eva").replace("11", "12"), "Anna, Ben, Carl, Dora and Emil have none"]
    assert leaked(spark, scratch, item, texts) == {0: True, 1: False}


def test_leak_with_values_of_another_word_count(spark, scratch):
    item = "On the way home from school little Anna counts 5 km of fence posts and paints them all green."
    texts = [item.replace("Anna", "Mary Ann"), item.replace("5 km", "5km"), item.replace("Anna", "Mary Ann").replace("fence", "stone")]
    assert leaked(spark, scratch, item, texts) == {0: False, 1: False}


#: Addresses, numbers and keys made up for the test.
PRIVATE = {
    "email": "jo.doe.34@mail7.example.com",
    "phone": "+1 (017) 555-7713",
    "card": "4111 1111 1111 1111",
    "ip": "97.51.17.173",
    "token": "04dbebab91ab85687d33eeaaf9ac699e1188f962",
    "ssn": "123-45-6789",
    "person": "Mrs Maria Müller",
}


def test_surrogates(spark, docs):
    text = " and ".join(PRIVATE.values())
    rows = spark.createDataFrame([(1, f"{text}."), (2, f"Version 4.0 of 2024-01-01; {PRIVATE['email']} {PRIVATE['email']}")], "doc_id long, text string")
    first, second = surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()
    assert [e["kind"] for e in first["entities"]] == list(PRIVATE)
    for e, old in zip(first["entities"], PRIVATE.values()):
        assert first["text"][e["start"] : e["end"]] == e["surrogate"] != old and old not in first["text"]
        if e["kind"] not in ("ip", "person"):
            assert re.sub(r"[a-z]", "a", re.sub(r"\d", "0", e["surrogate"])) == re.sub(r"[a-z]", "a", re.sub(r"\d", "0", old)) or e["kind"] == "token"
    assert first["entities"][-1]["surrogate"].split()[1] in surrogates.FEMALE_NAMES
    new = first["entities"][0]["surrogate"]
    assert second["text"] == f"Version 4.0 of 2024-01-01; {new} {new}"
    same = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert all(same[10 * i]["text"] == t and same[10 * i]["item"] == "x" for i, t in enumerate(TEXTS))


def test_every_listed_name_is_found_alone(spark):
    titles = "|".join((surrogates.MALE_TITLES, surrogates.FEMALE_TITLES, surrogates.OTHER_TITLES)).split("|")
    names = [*surrogates.MALE_NAMES, *surrogates.FEMALE_NAMES, *titles, *(f"{t}." for t in titles)]
    # sentences made up for the test
    rows = spark.createDataFrame([(n, f"Ayer {n} García habló con su vecino.") for n in names], "name string, text string")
    assert [r["name"] for r in surrogates.replace_personal_data(rows, "key").collect() if len(r["entities"]) != 1 or "García" in r["text"]] == []


def test_surrogates_are_distinct():
    assert len({surrogates.permute(f"{i:03d}", b"k", "x") for i in range(1000)}) == 1000
    assert len({surrogates.surrogate("ip", f"10.0.{i // 256}.{i % 256}", b"k") for i in range(5000)}) == 5000
    assert len({surrogates.surrogate("card", f"{i:013d}", b"k") for i in range(5000)}) == 5000


def test_later_mentions_of_a_name_follow_it(spark):
    # sentences made up for the test
    texts = ["Mr John Smith's dog barked. Later Smith left, and Smithson stayed.", "So Smith and John left.", "Dr. Lee met Anna Lee; Lee’s coat"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    first, second, third = (r["text"] for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect())
    given, family = re.fullmatch(r"Mr (\w+) (\w+)'s dog barked\. Later (?:\w+) left, and Smithson stayed\.", first).groups()
    assert family != "Smith" and given in surrogates.MALE_NAMES and f"Later {family} left" in first and second == texts[1]
    assert "Lee" not in third and len(set(re.findall(r"\w+", third)) & {"Dr", "met", "coat"}) == 3


def test_long_words_are_searched_in_linear_time(spark):
    text = "jo@mail.example.com " + "iVBORw0KGgo" * 100_000
    start = time.monotonic()
    new, entities = surrogates.Replacer("key").replace(text)
    assert time.monotonic() - start < 1 and len(entities) == 1 and new.endswith(text[-1_000_000:])


def test_every_text_that_the_patterns_match_is_searched(spark):
    # numbers made up for the test
    texts = ["+12 (345) 67 89", "(345) 678-9012", "call 345.678.9012", "DE89 ABCD EFGH IJKL", "1.2.3.4", "123-45-6789", "+٣٤ ٥٦٧ ٨٩٠", "Api_Key: abcdefghi", "4111111111111111", "jo@a.de"]
    replacer = surrogates.Replacer("key")
    rows = surrogates.replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert sorted(r["text"] for r in rows) == sorted(replacer.replace(t)[0] for t in texts) and not {r["text"] for r in rows} & set(texts)
    assert replacer.find("order 7536784127813050") == []


def test_short_items_are_found_whole_and_word_for_word(spark, scratch):
    """Items too short for a template count where all their words stand; long texts and repeats are no matter."""
    texts = ["so name the capital of France.", "name the capital of Spain", "Name the capital", "name the capital of France, name the capital of France", None, "w " * 50_000 + "the capital of France name"]
    assert leaked(spark, f"{scratch}/a", "name the capital of France?", texts) == {0: True, 3: True}
    assert leaked(spark, f"{scratch}/b", "?", ["what ?", "what"]) == {0: True}


def test_leaks_in_very_long_runs_of_numbers_and_names(spark, scratch):
    item = "On the way home from school little Anna counts 5 km of fence posts and paints them all green."
    numbers, names = ",".join(["12"] * 100_000), "Anna " * 100_000
    texts = [numbers, names, f"{numbers} {item} {names}", " ".join(["7"] * 100_000)]
    assert leaked(spark, scratch, item, texts) == {2: True}
