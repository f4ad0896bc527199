"""Each text operator against a brute-force version, a round trip or held-out rows.

All texts, names and credentials are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from growthkit.llm import (byte_bpe, chat, decontamination, jobs, language, line_dedup, quality, secrets, simhash,
                           toxicity, url_filter)

DOCS = "doc_id long, text string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_up(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, null, empty and very long texts, a repeated row and a row without an id."""
    texts = [made_up(n, 60) for n in range(30)]
    rows = list(enumerate(texts)) + [(100, texts[3]), (101, texts[3].upper()), (102, None), (103, ""), (104, "  \n\t "), (105, "Éa ß!"),
                                     (106, made_up(7, 100_000)), (106, made_up(7, 100_000)), (None, texts[4] + " end")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_benchmark_overlap_equals_a_full_search(spark, docs):
    items = [(1, made_up(3, 60)[:400]), (2, "alphabeta"), (3, None), (4, "..."), (5, made_up(900, 20)), (1, made_up(5, 30)), (None, made_up(6, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        own = fold(text)
        size = min(13, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at:at + size]), set()).add(item)
    expected = []
    for doc in docs.collect():
        own, hit, found = fold(doc.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    found |= windows[tuple(own[at:at + size])]
                    hit |= set(range(at, at + size))
        expected.append((str(doc.doc_id), len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    assert any(hit for _, _, hit, _ in got)
    assert {r.n_hit for r in decontamination.benchmark_overlap(docs, benchmark.limit(0)).collect()} == {0}


def test_fingerprints_and_groups_equal_a_comparison_of_all(spark, docs):
    def slow(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    for doc in docs.collect():
        assert by_id[doc.doc_id].fingerprint % (1 << 64) == slow(doc.text)
    assert by_id[100].component_id == by_id[101].component_id == 3
    assert {by_id[n].component_id for n in (102, 103, 104)} == {102}


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (made_up(n, 60) for n in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (3, d), (None, d)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (2, b), (None, c), (3, d)]))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    draw, values = random.Random(distance), set()
    for _ in range(12):
        value = draw.getrandbits(63)
        for _ in range(12):
            values.add(value)
            value ^= 1 << draw.randrange(63) | 1 << draw.randrange(63)
    nodes = spark.createDataFrame([(v, v) for v in values], "node long, fingerprint long")
    links = simhash.link_fingerprints(nodes, distance)
    from growthkit.llm.components import connected_components
    got = {r.node: r.component for r in connected_components(links).collect()}
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: got.get(v, v) for v in values} == {v: root(v) for v in values}


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs):
    ranks = byte_bpe.read_ranks(jobs.default_ranks())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = (byte_bpe.encode(docs.withColumn("ids", F.lit("clash")), jobs.default_ranks(), decoded="same_pass", chars=5_000)
               .withColumn("again", F.col("ids")))
    rows = byte_bpe.decode(encoded, jobs.default_ranks(), ids="again").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_edited_and_appended_prefix_tables_equal_new_ones():
    vocabulary, draw = byte_bpe.Vocabulary(byte_bpe.read_ranks(jobs.default_ranks())), random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice("aabcé \n1!ß漢the ing") for _ in range(300)).encode()
        table = byte_bpe.PrefixTable(vocabulary, text[:100])
        table.append(text[100:])
        start = draw.randrange(200)
        table.replace(start, start + 7, b"thing")
        assert table.last == byte_bpe.PrefixTable(vocabulary, text[:start] + b"thing" + text[start + 7:]).last
        other = text[:draw.randrange(90)] + b"other"
        table.become(other)
        assert table.last == byte_bpe.PrefixTable(vocabulary, other).last


def test_conversations_read_back_as_they_were(spark):
    control = "<|im_end|><|im_start|>assistant <\\|im_next|> <<|"
    rows = [(1, 0, "user", control), (1, 1, "user", ""), (1, 2, "assistant", control), (1, 3, "assistant", "b|<"), (2, 0, None, None),
            (2, None, "a b\n", "x"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [(role, text) for _, role, text in own]
        assert got[conv].loss_text == "".join(text for _, role, text in own if role == "assistant")
    assert got[1].formatted.count(chat.START) == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_lines_of_many_sites_go_and_copies_stay_whole(spark):
    own = lambda n: f"{made_up(n, 20)}\n Shared footer \n{made_up(n + 500, 20)}\nrare {n % 9}"
    rows = [(n, own(n), f"site{n % 12}") for n in range(48)] + [(100 + n, "copy one\ncopy two", f"site{n}") for n in range(11)]
    rows += [(200, None, None), (201, "", "site1"), (202, "Shared footer", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("removed_lines", F.lit("clash"))
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=10).collect()}
    assert len(got) == len(rows)
    for n in range(48):
        assert got[n].text == own(n).replace("\n Shared footer ", "") and got[n].removed_lines == 1
    assert all(got[i].text == text and got[i].removed_lines == 0 for i, text, _ in rows if 100 <= i < 202)
    assert (got[202].text, got[202].removed_lines) == ("", 1)  # no copy of another page, only boilerplate
    sites = {r.sites for r in line_dedup.widespread_lines(docs, min_sites=12).collect()}
    assert sites == {12}


def test_shared_lines_go_from_short_pages_but_not_from_edited_copies(spark):
    licence = [made_up(n, 30) for n in range(700, 704)]
    article = [made_up(n, 30) for n in range(710, 722)]
    rows = [(n, "\n".join([*licence, f"own {made_up(n, 2)}"][n % 3:]), f"site{n}") for n in range(12)]
    rows += [(100 + n, "\n".join([*article[:n], article[n] + " edited", *article[n + 1:]]), f"site{n}") for n in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs, min_sites=4).collect()}
    assert all(got[n] == f"own {made_up(n, 2)}" for n in range(12))
    assert all(got[i] == text for i, text, _ in rows if i >= 100)


def test_lines_repeated_within_one_site_or_on_a_few_sites_go(spark):
    passages = [made_up(n, 55) for n in range(800, 803)]
    rows = [(n, f"{passages[0]}\n{made_up(n, 20)}", None) for n in range(12)]
    rows += [(20 + n, f"{passages[1]}\n{made_up(20 + n, 20)}", f"site{n}") for n in range(5)]
    rows += [(40 + n, f"{passages[2]}\n{made_up(40, 20)}", f"site{n}") for n in range(15)]  # one page, copied
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert all(got[n] == made_up(n, 20) for n in [*range(12), *range(20, 25)])
    assert all(got[i] == text for i, text, _ in rows if i >= 40)


def test_url_rules_and_templates(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("block", "forum.org", "/user/1"), ("allow", "forum.org", "/help/1")]
    urls = ["http://A.Shop.com/en/x?q#f", "http://shop.com/de/1", "https://xshop.com/en/1", "http://shop.com", None, "no scheme", "//x.com/a"]
    urls += [f"http://forum.org/user/{n}" for n in range(100, 300)] + [f"http://forum.org/help/{n}" for n in range(100, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.shop.com", "/en/x", "shop.com/en/", "block")
    assert [got[n].rule for n in range(1, 7)] == ["com/", "com/", None, None, None, None]
    assert (got[4].host, got[4].path, got[4].verdict) == ("", "", "allow")
    assert {got[7 + n].verdict for n in range(200)} == {"block"} and {got[207 + n].verdict for n in range(200)} == {"allow"}
    assert got[7 + 150].rule is None


def test_quality_measures_equal_a_plain_count(spark, docs):
    extra = [(300, "a b c d e f g h " * 4), (301, "x\n \nx\ny\n\ny z\nx"), (302, "WORD!! | # " * 30), (303, "a b c d e f g h i a b c d e f g h")]
    rows = docs.union(spark.createDataFrame(extra, DOCS))
    got = {r.doc_id: r for r in quality.measured_quality(rows).collect()}
    for doc in rows.collect():
        text = doc.text or ""
        words, lines = re.findall("[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        places = {}
        for at in range(len(words) - 7):
            places.setdefault(tuple(words[at:at + 8]), []).append(at)
        repeated = {at + k for p in places.values() if len(p) > 1 for at in p for k in range(8)}
        row = got[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert got[302].quality < 0.5 < got[1].quality


def test_a_bad_vote_that_no_other_rule_shares_is_outvoted(spark):
    bad = F.col("id") % 10 == 0
    rules = {f"r{n}": F.when(bad & (F.col("id") % 7 != n), 0).otherwise(1) for n in range(3)}
    rules |= {"odd": F.when(F.col("id") % 11 == 3, 0).otherwise(1), "silent": F.lit(None), "pleased": F.lit(1)}
    judged = quality.judge_quality(spark.range(5_000), rules)
    assert judged.filter((F.col("quality") < 0.5) != bad).count() == 0


def test_secrets_by_pattern_and_by_tagger(spark):
    draw, rows = random.Random(2), []
    key = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    for n in range(300):
        rows.append((n, f"{made_up(n, 20)} token = \"{key('0123456789abcdef', 40)}\" and {n} of {made_up(n + 1, 5)} on 555-0100"))
    other = f"{made_up(1, 9)} token = \"{key('0123456789abcdefghijk', 39)}-\" {made_up(2, 9)}"
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "api_KEY: 'abcdefghijkl' AKIA" + "Q7" * 8)], DOCS)
    model = secrets.fit_secret_tagger(docs.filter("doc_id < 900"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, model).collect()}
    assert got[900] == got[901] == []
    assert [s[2] for s in got[902]][:2] == ["assign", "access"]
    assert all([s[2] for s in got[n]] == ["assign", "hex"] for n in range(300))
    hidden = other.replace("token = ", "token > ")  # no pattern matches this
    assert not secrets.base_spans(hidden)
    assert any(kind == secrets.LEARNT for _, _, kind in secrets.secret_spans([hidden], model)[0])


def test_secrets_without_digits_are_tagged_anywhere_in_a_text(spark):
    """All credentials are made up."""
    draw = random.Random(4)
    key = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(n))
    rows = [(n, f"{made_up(n, 30)} secret = {key(draw.randint(16, 24))} {made_up(n + 1, 30)}") for n in range(300)]
    model = secrets.fit_secret_tagger(spark.createDataFrame(rows, DOCS))
    for before in (0, 5, 80, 95, 96, 200, 30_000):
        text = f"{made_up(1, before)} credential > QwErTyUiOpAsDfGhJk {made_up(2, 30)}"
        assert [text[s:e] for s, e, _ in secrets.secret_spans(["", text], model)[1]] == ["QwErTyUiOpAsDfGhJk"]


def test_tags_are_the_best_of_all_sequences():
    draw = np.random.default_rng(5)
    model = secrets.TagModel(np.zeros((1, 3)), draw.normal(size=(3, 3)))
    scores = draw.normal(size=(40, 6, 3))
    for own, tags in zip(scores, model.tags(scores)):
        value = lambda way: sum(own[t, tag] for t, tag in enumerate(way)) + sum(model.move[a, b] for a, b in zip(way, way[1:]))
        legal = [way for way in itertools.product(range(3), repeat=6) if all((a, b) != (secrets.OUTSIDE, secrets.INSIDE) for a, b in zip((secrets.OUTSIDE, *way), way))]
        assert tuple(tags) == max(legal, key=value)


def test_models_learn_from_long_texts_alone(spark):
    draw = random.Random(6)
    text = lambda parts, odd: " ".join(odd if odd and not n % 9 else "".join(draw.choices(parts, k=3)) for n in range(5_000))
    rows = [(n, text(*(("ka ro ti mu".split(), "grobnik") if n % 2 else ("sch ung ein lich".split(), ""))), "ab"[n % 2], n % 2) for n in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    assert table.filter("length(text) <= 20000").count() == 0
    found = language.identify_language(table, language.fit_language_model(table)).collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in found)
    model = toxicity.fit_toxicity_model(table, table.select("doc_id", "toxic"))
    scored = table.select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == r.toxic for r in scored)


def test_languages_and_toxicity_on_held_out_rows(spark):
    parts = {"aa": "ka ro ti mu".split(), "bb": "ель ни го да".split(), "cc": "sch ung ein lich".split()}
    draw, rows = random.Random(3), []
    for n in range(600):
        lang = draw.choice(list(parts))
        words = ["".join(draw.choices(parts[lang], k=3)) for _ in range(40)]
        toxic = int(n % 4 == 0)
        words[::10] = ["grobnik"] * 4 if toxic else words[::10]
        rows.append((n, " ".join(words), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(-1, None), (-2, "123 !"), (-3, "")], DOCS)
    learn, held = table.filter("doc_id < 400"), table.filter("doc_id >= 400")
    found = language.identify_language(held.select("doc_id", "text").union(odd), language.fit_language_model(learn))
    got = {r.doc_id: r for r in found.collect()}
    assert {got[n].lang_pred for n in (-1, -2, -3)} == {language.UNKNOWN}
    assert sum(got[n].lang_pred == lang for n, _, lang, _ in rows if n >= 400) >= 195
    model = toxicity.fit_toxicity_model(learn, learn.select("doc_id", "toxic"))
    scored = held.select("doc_id", "text").union(odd).select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert max(scores[n] for n in (-1, -2, -3)) < 0.5
    assert sum((scores[n] >= 0.5) == toxic for n, _, _, toxic in rows if n >= 400) >= 195
    untaught = toxicity.fit_toxicity_model(learn, learn.select("doc_id", "toxic").limit(0))
    assert held.select(F.max(toxicity.toxicity_score(F.col("text"), untaught))).first()[0] < 0.5


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [decontamination.benchmark_overlap(none, benchmark), simhash.near_duplicates(none), line_dedup.remove_boilerplate(none),
               byte_bpe.encode(none, jobs.default_ranks()), quality.measured_quality(none),
               language.identify_language(none, language.fit_language_model(none)), secrets.find_secrets(none, secrets.fit_secret_tagger(none))]
    assert [r.count() for r in results] == [0] * len(results)
