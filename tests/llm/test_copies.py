"""Near duplicates, copied lines and benchmark leaks against plain-Python versions. All texts are made up for the tests."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tapline.llm import near_dedup
from tapline.llm.components import connected_components
from tapline.llm.decontamination import mark_leaks
from tapline.llm.line_dedup import remove_copied_lines
from tapline.llm.near_dedup import near_duplicates
from tapline.llm.scratch import Scratch

WORD = "[^\x20\x09-\x0D]+"
TEXTS = "doc_id long, text string"


def shingles(text):
    words = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "x" * 70_000, 6: "É a b c d e", 7: "é a b c d e"}
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 30, 200]))]
        for _ in range(rng.choice([1, 3, 25])):
            words = [f"n{rng.randrange(900)}" if rng.random() < 0.02 else w for w in base]
            texts[len(texts)] = rng.choice([" ", "\n"]).join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups_of(texts, links)
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()], TEXTS + ", component_id int")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (len(sets[i]), expected[i]) for i in texts} == {i: (r.n_shingles, r.component_id) for i, r in found.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_links_are_stored_before_they_are_joined_to_groups(spark, monkeypatch):
    plans = []

    def recorded(edges, *args):
        plans.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return connected_components(edges, *args)

    monkeypatch.setattr(near_dedup, "connected_components", recorded)
    near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g"), (3, "h")], TEXTS))
    assert plans and not [plan for plan in plans if "InArrow" in plan]


def test_copies_edited_independently_join_an_original_among_them(spark):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1001):
        words = list(original)
        for block in range(8 if i != 500 else 0):  # each edit changes five shingles
            words[block * 36 + rng.randrange(5, 31)] = f"n{i}-{block}"
        rows.append((i, " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all(alike(i, 500) >= 0.75 for i in range(1001)) and max(alike(*rng.sample(range(500), 2)) for _ in range(2000)) < 0.75
    assert near_duplicates(spark.createDataFrame(rows, TEXTS)).filter("component_id = 0").count() == 1001


def test_two_groups_of_a_large_bucket_meet_once_in_a_task_of_two_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_PART", 50)
    root = {i: 0 if i < 130 else i for i in range(700)}  # one group of 130, all others alone
    rows = [(1, (i, 9, r, [0] * (2 * near_dedup.PLANE))) for i, r in root.items()]
    dealt = near_dedup._dealt(spark.createDataFrame(rows, "bucket long, member struct<id: long, n: int, root: long, sketch: array<long>>"))
    tasks = {}
    for row in dealt.collect():
        tasks.setdefault(row.part, []).append(row)
    assert max(map(len, tasks.values())) < 2 * 50 * 1.6  # parts are dealt by hash
    met = []
    for task in tasks.values():
        table = pa.Table.from_pylist([r.asDict() for r in task])
        met += [tuple(sorted((task[row].id, task[other].id))) for row, others in near_dedup._met(table, 75) for other in others]
    assert sorted(met) == [(a, b) for a, b in combinations(root, 2) if root[a] != root[b]]


def test_empty_tables_and_missing_ids_give_defined_results(spark):
    empty = spark.createDataFrame([], TEXTS)
    questions = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(empty).count() == remove_copied_lines(empty).count() == mark_leaks(empty, questions).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], TEXTS)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(odd).collect())[1:] == [(1, 1, True)] * 2
    assert remove_copied_lines(odd, min_words=2).filter("removed_lines > 0").count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "node long, root long").repartition(7), Scratch(spark, "test"), "c")
    expected = groups_of({n for e in edges for n in e}, edges)
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in expected.items() if n != r}


def without_copied_lines(rows, min_words):
    """Every run of lines with words is looked up; what lies in one that occurred before goes."""
    texts = [(i, text.split("\n")) for i, text in sorted(rows)]
    worded = [[at for at, line in enumerate(lines) if re.search(WORD, line)] for _, lines in texts]
    runs = {}
    for doc, (_, lines) in enumerate(texts):
        for a, b in combinations(range(len(worded[doc]) + 1), 2):
            runs.setdefault(tuple(lines[at] for at in worded[doc][a:b]), []).append((doc, a, b))
    gone = [set() for _ in texts]
    for run, places in runs.items():
        if sum(len(re.findall(WORD, line)) for line in run) >= min_words:
            first, _, end = min(places)
            for doc, a, b in places:
                if doc != first or a >= end:
                    gone[doc].update(range(a, b))
    out = {}
    for doc, (i, lines) in enumerate(texts):
        removed = {worded[doc][n] for n in gone[doc]}
        removed |= {at for n in gone[doc] if n + 1 in gone[doc] for at in range(worded[doc][n], worded[doc][n + 1])}
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in removed)
    return out


@pytest.mark.parametrize("min_words", [1, 3, 7, 12])
def test_lines_go_if_a_long_enough_run_occurred_before(spark, min_words):
    rng = random.Random(min_words)
    pool = ["a", "b c", "d e f", "", "g h i j k", "  ", "l"]
    rows = [(i, "\n".join(rng.choices(pool[: rng.randint(1, 7)], k=rng.randint(1, 14)))) for i in range(40)]
    found = remove_copied_lines(spark.createDataFrame(rows, TEXTS), min_words=min_words)
    assert {r.doc_id: r.text for r in found.collect()} == without_copied_lines(rows, min_words)


def test_questions_are_found_with_other_numbers_and_names(spark):
    asked = "In a shop Tom buys 12 apples for 3 dollars each and then gives Anna 4 of them before Tom eats 2."
    docs = {
        1: f"Some words before. {asked} And after.",
        2: asked.replace("Tom", "Bob").replace("12", "15").replace("Anna", "Mia").replace("dollars", "euros"),
        3: asked.replace("Tom", "Bob").replace("Anna", "Bob").replace("12", "15").replace("3", "7").replace("4", "9"),  # two people have become one
        4: "In a shop there are apples and pears for all who come in time.",
        5: None,
        6: "",
    }
    questions = spark.createDataFrame([(7, asked), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_ids, r.contaminated) for r in mark_leaks(spark.createDataFrame(list(docs.items()), TEXTS), questions).collect()}
    assert found == {i: ([7], True) if i < 3 else ([], False) for i in docs}


def test_more_text_never_hides_a_copied_passage(spark):
    asked = "In a shop Tom buys 12 apples for 3 dollars each and then gives Anna 4 of them before Tom eats 2."
    words = asked.split()
    docs = [(1, " ".join(words[:15])), (2, asked.replace("before Tom", "before Anna")), (3, " ".join(words[:15]) + " and Anna 9 of them before Anna eats 9."), (4, " ".join(words[:9]))]
    found = mark_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame([(7, asked)], "item_id long, text string")).collect()
    assert {r.doc_id: r.contaminated for r in found} == {1: True, 2: True, 3: True, 4: False}


def test_copied_questions_are_found_whatever_their_words(spark):
    asked = {1: "What is 12 times 7?", 2: "Which planet is the largest?", 3: "Add 3 4 5 6 7 8 9 10 and 11."}
    docs = [(1, "So: what is 12 times 7? 84."), (2, "Quiz Which planet is the largest? Jupiter"), (3, f"Task {asked[3]}"), (4, "What is 13 times 8? Add 4 5 6 7 8 9 10 11 and 12.")]
    found = mark_leaks(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {r.doc_id: r.item_ids for r in found} == {1: [1], 2: [2], 3: [3], 4: []}
