"""Spelling variants, phrases and source mixing against brute-force versions.

All texts and words are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from growthkit.llm import collocations, jobs, mixing, spelling

FOLD = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def variants(counts: dict[str, int]) -> list[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        around = [x for x in counts if one_edit(word, x)]
        best = min(around, key=lambda x: (-counts[x], x), default=None)
        near[word], forms[word] = len(around), best if best and counts[best] >= 2 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, n, near[word], forms[word], counts.get(forms[word]), root))
    return sorted(rows)


@pytest.mark.parametrize("tile", [4096, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, tile):
    """Also with tiles so small that words with a common part are split into blocks."""
    monkeypatch.setattr(spelling, "TILE", tile)
    draw = random.Random(tile)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 9))): draw.choice([3, 4, 7, 15, 40, 90, 200]) for _ in range(500)}
    words |= {"z" * 30_000: 3, "z" * 29_999: 9, "x𝔘y": 5, "xy": 12}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(rows.repartition(3)).select("word", "n", "n_near", "form", "form_n", "root").collect())) == variants(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Thing thing THING, Élan élan", None, "", "word1word " * 3, "ab " * 9, "tail " * 200_000 + "thing"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(map(tuple, spelling.count_words(rows).collect())) == {"thing": 4}
    assert dict(map(tuple, spelling.count_words(rows, least_length=4, least_count=1).collect())) == {
        "thing": 4, "Élan": 1, "élan": 1, "word": 6, "tail": 200_000}
    assert spelling.group_variants(spelling.count_words(rows.limit(0))).count() == 0


def phrases(rows, least: int, top: int, longest: int = 5) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[n:n + size]) for n in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[n:n + size] for p, a in frequent.items() for size in range(2, len(p)) for n in range(len(p) - size + 1) if a >= own[p[n:n + size]]}
        scored = []
        for p, a in frequent.items():
            cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        ranked = sorted(x for x in scored if tuple(x[2].decode().split(" ")) not in inner)[:top]
        found += [(lang, n, p.decode(), -a, l, r, totals[lang], -score) for n, (score, a, p, l, r) in enumerate(ranked, start=1)]
    return sorted(found)


def made_up_texts() -> list[tuple]:
    draw = random.Random(1)
    words = ["New", "york", "new", "a", "über", "b", "c\x1cd", "É", "the", "of"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\r\n"]) for _ in range(n))
    rows = [(draw.choice(["en", "en", "de", None, "und"]), text(draw.randint(0, 60))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", " . "), ("en", text(60_000)), ("en", "a " * 5_000), ("de", "one two three four five six. " * 9)]


def test_phrases_equal_a_count_of_all(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ROW", 10_000)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations.find_collocations(docs, least=9, top=150).collect()
    assert sorted(map(tuple, found)) == phrases(rows, 9, 150)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_phrases_counted_in_several_tries_equal_those_of_one(spark):
    docs = spark.createDataFrame(made_up_texts(), "lang string, text string")
    numbered = collocations.number_words(docs).cache()
    wanted = collocations.candidates(numbered, least=9).cache()
    one, several = (sorted(map(tuple, collocations.count_phrases(numbered, wanted, block).collect())) for block in (10 ** 6, 400))
    assert wanted.count() > 800 and one == several


def test_scores_stay_exact_beyond_64_bits(spark):
    n, a = 10 ** 16 + 7, 10 ** 13 + 3
    counts = spark.createDataFrame([("en", "x", 3 * a), ("en", "y", 5 * a), ("en", "x y", a)], "lang string, phrase string, n long")
    row = collocations.score_phrases(counts, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * a * n // (15 * a * a)


def targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    left, open_ones, found = share * sum(sizes.values()), dict(weights), {}
    while open_ones:
        level = left / sum(open_ones.values())
        full = [s for s, w in open_ones.items() if level * w > most * sizes[s]]
        if not full:
            return found | {s: level * w for s, w in open_ones.items()}
        for s in full:
            found[s] = most * sizes[s]
            left -= found[s]
            del open_ones[s]
    return found


def test_sources_meet_their_targets_and_follow_their_schedules(spark):
    draw = random.Random(2)
    docs = [(n, draw.choice(["a", "a", "a", "b", "c", None]), draw.randint(0, 90), "kept") for n in range(3_000)]
    docs += [(5_000, "b", 9_000, "kept"), (1, "a", 5, "kept"), (1, "a", 5, "kept"), (None, "d", 7, None), (6_000, "d", None, None)]
    schedule = [("a", 0.0, 1.0), ("a", 1.0, 1.0), ("b", 0.0, 6.0), ("b", 0.5, 0.0), ("b", 1.0, 0.0), (None, 0.0, 0.0), (None, 1.0, 4.0), ("c", 0.0, 9.0), ("c", 1.0, 9.0)]
    mix = lambda rows: mixing.mix_sources(rows, spark.createDataFrame(schedule, "source string, progress double, weight double"))
    rows = spark.createDataFrame(docs, "doc_id long, source string, size long, target string")
    found = mix(rows).collect()
    sizes = {s: sum(d[2] or 0 for d in docs if d[1] == s) for s in ("a", "b", "c", None, "d")}
    wanted = targets(sizes, {"a": 1.0, "b": 1.5, None: 2.0, "c": 9.0}, 1.5, 2.0) | {"d": 0.0}
    for source, target in wanted.items():
        own = [r for r in found if r.source == source]
        assert len(own) == sum(d[1] == source for d in docs)
        assert {round(r.target, 6) for r in own} == {round(target, 6)} and {r.source_size for r in own} == {sizes[source]}
        assert sum(r.taken for r in own) == pytest.approx(target, abs=1)
    assert all(r.taken <= 2 * (r.size or 0) for r in found)
    places = [r.position for r in found if r.position is not None]
    assert places == sorted(places) and all(r.position is None for r in found[len(places):])
    # The null source's weight grows from nothing, so a quarter of its words come in the first half.
    uses = [(u.position, u.words) for r in found if r.source is None for u in r.uses]
    assert sum(w for p, w in uses if p < 0.5) == pytest.approx(wanted[None] / 4, rel=0.02)
    assert max(u.position for r in found if r.source == "b" for u in r.uses) <= 0.5
    again = mix(rows.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix(rows.limit(0)).count() == 0


def test_documents_of_a_folder_are_mixed(spark, sf001):
    rows = jobs.mixed_documents(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "text").toPandas()
    docs["words"] = [len(re.findall("[^\x20\x09-\x0D]+", t or "")) for t in docs.text]
    both = rows.merge(docs, on="doc_id")
    assert len(both) == len(rows) == len(docs) and (both["size"] == both.words).all()
    sizes = both.groupby("source", dropna=False)["size"].sum()
    order = sorted((s for s in sizes.index if isinstance(s, str))) + [s for s in sizes.index if not isinstance(s, str)]
    wanted = targets(dict(sizes), {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}, 1.5, 2.0)
    for source, own in both.groupby("source", dropna=False):
        assert np.allclose(own.target, wanted[source]) and own.taken.sum() == pytest.approx(wanted[source], abs=1)
