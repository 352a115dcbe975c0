"""Collocations against counts of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tapline.llm.collocations import mine_collocations

TEXTS = "doc_id long, lang string, text string, phrase string, n int"


def expected(docs, min_count, most, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key) > 2}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    rows = []
    for (lang, *words), a in frequent.items():
        if any(len(other) - 1 > len(words) and other[0] == lang and 100 * b >= 50 * a and inside(words, list(other[1:])) for other, b in frequent.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    found, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= most:
            found.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def made_up(rng):
    words = ["the", "The", "of", "Ünd", "ünd", "new", "york", "york's", "|", "x" * 300, "", *(f"w{i}" for i in range(40))]
    fixed = ["once upon a time there was a king", "new york city", "the the the the"]
    text = lambda: "".join(rng.choice(fixed if rng.random() < 0.15 else words) + rng.choice([" "] * 9 + ["\t ", ". ", "\n", ","]) for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(300)] + [("en", None), ("de", ""), ("de", " .")]


@pytest.mark.parametrize("max_words, most, key_bits", [(3, 2000, 64), (3, 15, 8), (4, 2000, 64), (2, 2000, 64)])
def test_phrases_equal_those_counted_one_by_one(spark, max_words, most, key_bits):
    docs = made_up(random.Random(11))
    frame = spark.createDataFrame([(i, lang, text, "x", 1) for i, (lang, text) in enumerate(docs)], TEXTS)
    found = mine_collocations(frame, max_words, 10, most, key_bits=key_bits).collect()
    assert sorted(tuple(r)[:8] for r in found) == sorted(expected(docs, 10, most, max_words))


def test_a_fixed_expression_is_shown_whole(spark):
    docs = [("en", "It was said that once upon a time there was a king.")] * 12 + [("en", "once upon a hill")] * 3
    found = mine_collocations(spark.createDataFrame(docs, "lang string, text string")).collect()
    passages = {r.phrase: r.passage for r in found}
    # "once upon" also occurs without what stands before and after it here.
    assert passages["it was said"] == "it was said that once"
    assert passages["a time there"] == "a time there was a king"
    assert passages["once upon a"] is None


def test_an_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], TEXTS)).count() == 0
