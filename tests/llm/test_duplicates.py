"""Duplicate removal against plain versions that compare everything with everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storefront.llm.linked_groups import connected_groups, deal, explore, join_pairs
from storefront.llm.near_copies import drop_near_copies, find_near_copies
from storefront.llm.repeated_lines import Characters, edit_distance, meetings, most_edits, remove_repeated_lines, similar_links
from storefront.llm.repeated_phrases import remove_repeated_phrases
from storefront.llm.repeated_strings import remove_repeated_strings
from storefront.runtime import ensure_checkpoint_dir
from tests.llm.samples import SCHEMA, documents, framed_lines

LAST = 1 << 63


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text: str | None, size: int) -> frozenset:
    own = words(lower(text or ""))
    return frozenset(tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


def components(rows, size: int, percent: int) -> dict:
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        least[root(i)].append(r[0])
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in least.items()}
    return Counter((r[0], len(sets[i]), smallest[root(i)]) for i, r in enumerate(rows))


@pytest.mark.parametrize(("shingle", "percent"), [(4, 80), (5, 80), (2, 60)])
def test_near_copies_match_all_pairs(docs, rows, shingle, percent):
    found = find_near_copies(docs, shingle, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(rows, shingle, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_buckets_and_clusters_are_cut_but_whole(spark, monkeypatch):
    from storefront.llm import near_copies

    monkeypatch.setattr(near_copies, "BUCKET_LIMIT", 3)
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 100)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[: i % 50], f"x{i}", *base[i % 50 + 1 :]]), None, None, None) for i in range(40)]
    found = find_near_copies(spark.createDataFrame(rows, SCHEMA), 2, 80).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(rows, 2, 80)


def test_one_document_of_each_group_stays(docs, rows):
    left = drop_near_copies(docs, 5, 80)
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    with_words = [shingles(t, 5) for t in texts if words(t)]
    assert len(with_words) == len(set(with_words))
    everything = {shingles(r[1], 5) for r in rows}
    assert all(any(100 * len(s & k) >= 50 * len(s | k) for k in with_words) for s in everything if s)
    assert sum(t is None for t in texts) == 2


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) if i % 2 else (i + 1, i) for i in range(50) if i != 20] + [(7, 7)], "node bigint, `group` bigint")
    assert {tuple(r) for r in connected_groups(links).collect()} == {(i, 0 if i <= 20 else 21) for i in range(51)}
    assert connected_groups(links.limit(0)).collect() == []


def test_each_two_members_of_a_cut_cluster_meet(spark):
    members = spark.createDataFrame([(i, 1, 10) for i in range(12)] + [(20, 2, 10), (21, 2, 10)], "node bigint, `group` bigint, weight bigint")
    tasks = defaultdict(set)
    for r in deal(members, 40).collect():
        tasks[r.task].add(r.node)
    assert all(any({i, j} <= t for t in tasks.values()) for i in range(12) for j in range(i))
    assert {20, 21} in tasks.values()


def test_repeated_phrases_match_a_plain_search(docs, rows):
    n = 13
    first = {}
    for r in rows:
        own = words(r[1])
        for i in range(len(own) - n + 1):
            key = tuple(own[i : i + n])
            first[key] = min(first.get(key, LAST), LAST if r[0] is None else r[0])
    expected = Counter()
    for r in rows:
        own = words(r[1])
        gone = set()
        for i in range(len(own) - n + 1):
            if first[tuple(own[i : i + n])] < (LAST if r[0] is None else r[0]):
                gone.update(range(i, i + n))
        expected[r[0], len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    for block_bytes in (8 << 20, 3000):
        found = remove_repeated_phrases(docs, n, block_bytes=block_bytes).select("row.doc_id", "n_words", "n_removed", "kept_text", "removed").collect()
        assert Counter(tuple(r)[:4] for r in found) == expected
        assert all(sum(s.length for s in r.removed) == r.n_removed for r in found)


@pytest.mark.parametrize("length", [400, 40, 8])
def test_repeated_strings_match_a_plain_search(docs, rows, length):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        spans = len(re.findall(b"\1+", gone))
        expected[i, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)] += 1
    for block_bytes in (4 << 20, 2000):
        found = remove_repeated_strings(docs, length, block_bytes=block_bytes).select("row.doc_id", "n_bytes", "n_removed", "removed", "kept").collect()
        assert Counter((r[0], r[1], r[2], len(r[3]), bytes(r[4])) for r in found) == expected


def test_edit_distance():
    cases = [("", "", 0), ("abc", "", 3), ("kitten", "sitting", 3), ("flaw", "lawn", 2), ("ab" * 40, "ba" * 40, 2), ("abcdef", "azced", 3)]
    assert [edit_distance(a, b) for a, b, _ in cases] == [n for *_, n in cases]
    assert [edit_distance(b, a) for a, b, _ in cases] == [n for *_, n in cases]


def test_most_edits_is_no_less_than_the_distance():
    r = random.Random(9)
    exact = 0
    for _ in range(300):
        line = [r.choice("abcd") * r.randint(0, 4) for _ in range(r.randint(0, 20))]
        other = line[: r.randint(0, 20)] + [r.choice("abcd")] * r.randint(0, 3) + line[r.randint(0, 20) :]
        a, b = " ".join(line), " ".join(other)
        assert most_edits(a, b) >= edit_distance(a, b)
        exact += most_edits(a, b) == edit_distance(a, b)
    assert exact > 20
    assert most_edits("one two three", "one three") == 4


def test_edit_distance_within_a_limit():
    r = random.Random(4)
    for _ in range(500):
        a = "".join(r.choices("abcd", k=r.randint(1, 300)))
        b = list(a)
        for _ in range(r.randint(0, 90)):
            at = r.randrange(len(b) + 1)
            b[at : at + 1] = r.choice(["", "a", "bc"])
        b, limit = "".join(b), r.randint(0, 120)
        exact, found = edit_distance(a, b), edit_distance(a, b, limit)
        assert found == exact if exact <= limit else limit < found


def test_many_edit_distances_at_once():
    r = random.Random(6)
    for size in (0, 1, 30, 63, 64, 65, 130, 700):
        base = r.choices("abcdé ", k=size)
        lines = ["".join(base)]
        for _ in range(30):
            line = base.copy()
            for _ in range(r.randint(0, size // 3)):
                at = r.randrange(len(line) + 1)
                line[at : at + 1] = r.choice(["", "a", "bc"])
            lines.append("".join(line + r.choices("abcdé ", k=r.choice([0, 0, 90]))))
        left, right = (x.ravel() for x in np.indices((31, 31)))
        limits = np.array([r.choice([20 * max(len(lines[i]), len(lines[j])) // 100, r.randint(0, 300)]) for i, j in zip(left, right, strict=True)])
        expected = [edit_distance(lines[i], lines[j]) <= limit for i, j, limit in zip(left, right, limits, strict=True)]
        assert Characters.of(lines).within(left, right, limits).tolist() == expected


def test_join_pairs_compares_many_pairs_in_one_call_and_none_within_a_group():
    calls = []

    def linked(left, right):
        calls.append(list(zip(left.tolist(), right.tolist(), strict=True)))
        return left + right == 7

    first, ends = np.array([0, 0, 2, 3, 4, 4, 6, 6]), np.array([6] * 6 + [8] * 2)
    assert join_pairs(first, ends, np.arange(8), lambda i, others: others != 3, linked).tolist() == [0, 0, 2, 2, 2, 2, 6, 6]
    assert calls == [[(0, 2), (0, 4), (0, 5), (1, 2), (1, 4), (1, 5), (2, 4), (2, 5), (3, 4), (3, 5)]]


def test_explore_leaves_what_is_joined_to_later_steps():
    asked = []

    def near(step):
        def hits(i, others):
            asked.extend((step, i, j) for j in others.tolist())
            return abs(others - i) == 2 if step == 0 else others + i == 9

        return hits

    assert explore(8, near(0)).tolist() == [0, 1, 0, 1, 0, 1, 0, 1]
    asked.clear()
    assert explore(8, near(0), near(1)).tolist() == [0] * 8
    assert not any(step and (i - j) % 2 == 0 for step, i, j in asked)


def test_lines_that_share_a_passage_are_linked_by_edit_distance_only(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(3, 8)))
    passage = [word() for _ in range(40)]
    lines = [" ".join([word() for _ in range(20)] + passage) for _ in range(60)]
    lines.append(lines[0] + " more")
    clusters = spark.createDataFrame([(i, 0) for i in range(61)], "node bigint, `group` bigint")
    texts = spark.createDataFrame([(i, x.encode()) for i, x in enumerate(lines)], "node bigint, value binary")
    ensure_checkpoint_dir(spark)
    assert [sorted(x) for x in similar_links(clusters, texts, 80).collect()] == [[0, 60]]


def test_repeated_lines(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)) + " mill"
    rows = [
        (1, f"{long}\nonly here, never again\nYes.\nCopyright 2020 by us", None, None, None),
        (2, f"Copyright 1999, by us!\n{long.replace('mill', 'milk')}\nYes.\nsomething quite different", None, None, None),
        (3, f"{long.upper()}\n\n{long}", None, None, None),
        (3, f"{long.upper()}\n\n{long}", None, None, None),
        (4, None, None, None, None),
        (5, "", None, None, None),
        (None, "something quite different\nnew in a row without id\n", None, None, None),
    ]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "n_lines", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, found)) == Counter(
        [
            (1, 4, 0, rows[0][1]),
            (2, 4, 3, "something quite different"),
            (3, 3, 2, ""),
            (3, 3, 2, ""),
            (4, 0, 0, None),
            (5, 1, 0, ""),
            (None, 3, 1, "new in a row without id\n"),
        ]
    )


def test_repeated_lines_keep_one_line_of_each_normal_form(docs, rows):
    normal = lambda line: " ".join(re.findall(r"[0a-z\u0080-\U0010ffff]+", re.sub("[0-9]", "0", lower(line))))
    before = {normal(line) for r in rows for line in (r[1] or "").split("\n") if normal(line)}
    after = Counter()
    for r in remove_repeated_lines(docs, percent=100).select("row.doc_id", "row.text", "kept_text").distinct().collect():
        after.update({normal(line) for line in (r.kept_text or "").split("\n") if normal(line)})
    assert set(after) == before
    assert max(after.values()) == 1


def test_short_lines_and_lines_without_blanks_are_copies_too(spark):
    rows = [(1, "Yes.\n今日は天気がいいです。\n!?", None, None, None), (2, "yes\n今日は天気がいいです。\n!?\nno", None, None, None)]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "kept_text").collect()
    assert {r.doc_id: r.kept_text for r in found} == {1: rows[0][1], 2: "!?\nno"}


def test_similar_lines_of_ordinary_length_are_found(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 8)))
    lines = []
    for size in range(5, 51):
        for changes in {1, 1 + size // 12, 1 + size // 7}:
            for _ in range(4):
                line = [word() for _ in range(size)]
                other = line.copy()
                for at in r.sample(range(size), changes):
                    other[at] = word()
                lines += [" ".join(line), " ".join(other)]
    alike = {i for i in range(0, len(lines), 2) if 100 * edit_distance(*lines[i : i + 2]) <= 20 * max(map(len, lines[i : i + 2]))}
    found = remove_repeated_lines(spark.createDataFrame([(i, x, None, None, None) for i, x in enumerate(lines)], SCHEMA))
    gone = {x.doc_id - 1 for x in found.where("n_removed = 1").select("row.doc_id").collect()}
    assert len(alike) > 400
    assert gone <= alike
    assert len(gone) >= 0.97 * len(alike)


def test_groups_of_similar_lines_match_brute_force(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(3, 8)))
    lines = []
    for copies in (1, 1, 2, 3, 5, 8, 20, 150):
        for _ in range(3):
            line = [word() for _ in range(r.randint(12, 40))]
            for _ in range(copies):
                line = line.copy()
                line[r.randrange(len(line))] = word()  # each differs in one word from the one before, so the group is a chain
                lines.append(" ".join(line))
    r.shuffle(lines)
    group = list(range(len(lines)))
    root = lambda i: i if group[i] == i else root(group[i])
    for i, a in enumerate(lines):
        for j in range(i):
            most = 20 * max(len(a), len(lines[j])) // 100
            if abs(len(a) - len(lines[j])) <= most and edit_distance(a, lines[j], most) <= most:
                a_root, b_root = sorted((root(i), root(j)))
                group[b_root] = a_root
    kept = {i for i in range(len(lines)) if root(i) == i}
    found = remove_repeated_lines(spark.createDataFrame([(i, x, None, None, None) for i, x in enumerate(lines)], SCHEMA))
    assert {x.doc_id for x in found.where("n_removed = 0").select("row.doc_id").collect()} == kept


def test_similar_lines_meet_among_many_that_share_their_frame(spark):
    lines = framed_lines()
    found = remove_repeated_lines(spark.createDataFrame([(i, x, None, None, None) for i, x in enumerate(lines)], SCHEMA))
    gone = {x.doc_id for x in found.where("n_removed = 1").select("row.doc_id").collect()}
    assert all(i % 2 for i in gone)
    assert len(gone) >= 0.85 * 150


def test_meetings_in_large_buckets():
    r = np.random.default_rng(3)
    bucket = np.repeat([1, 2, 3, 4], [3, 1, 100, 5000])
    part = np.where(bucket == 3, r.integers(0, 4, len(bucket)) << 15, np.where(r.random(len(bucket)) < 0.9, 7 << 10, r.integers(0, 1 << 20, len(bucket))))
    place = np.sort(bucket << 20 | part).astype(np.uint64)
    left, right, crowd = meetings(place)
    bucket = np.sort(bucket)
    assert (bucket[left] == bucket[right]).all() and (left > right).all() and len(left) < 70 * len(place)
    assert Counter(zip(left.tolist(), right.tolist(), strict=True)) == Counter([(1, 0), (2, 0), (2, 1)])
    assert crowd.tolist() == np.flatnonzero(bucket >= 3).tolist()  # whole, to be compared without a row for each pair


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_strings, remove_repeated_lines, find_near_copies, drop_near_copies])
def test_tables_without_rows_or_text(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
    assert len(remove(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect()) == 1
