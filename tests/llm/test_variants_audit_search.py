"""Spelling variants, filter audit and vector search against brute-force versions, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from storefront.llm import filter_audit, queries, spelling, vector_search
from tests.llm.samples import SCHEMA, documents


def _write(spark, scratch, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_of_random_words(spark):
    r = random.Random(4)
    counts = {"".join(r.choices("abé", k=r.randint(1, 7))): r.choice([1, 2, 3, 5, 9, 20, 50]) for _ in range(400)}
    frame = spark.createDataFrame([*counts.items(), (None, 5), ("", 9)], "word string, n bigint")
    found = spelling.group_variants(frame).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len(counts)
    assert {tuple(x) for x in found} == _variants(counts)


def test_variants_of_long_chains_and_no_words(spark):
    counts = {"x" * i: 2**i for i in range(1, 40)}
    found = spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n bigint"))
    assert {x.root for x in found.collect()} == {"x" * 39}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_spelling_query(spark, scratch):
    r = random.Random(5)
    words = ["Straße", "grüße", "walking", "walkings", "NAÏVE", "naïve", "tomato", "x÷y×z", "short"]
    rows = [(i if i else None, " ".join(r.choices(words, k=300)) + "-end_ 日本", "en", "web", 3) for i in range(30)] + [(40, None, None, None, None), (41, "", None, None, None)]
    counts: Counter[str] = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x7f" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    folder = _write(spark, scratch, documents=(rows, "doc_id bigint, text string, lang string, source string, n_chars int"))
    found = queries.spelling_variants(spark, folder)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(x) for x in found.collect()} == _variants(counts)


def _fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }
    return {name for name, failed in tests.items() if failed}


def test_filter_query(spark, scratch):
    r = random.Random(6)
    texts = [" ".join(r.choice(["lo", "mi", "é", "ka", "日"]) + str(r.randint(0, 2 * k)) for _ in range(n)) for n in (10, 190, 201, 400) for k in (3, 90, 900)]
    texts += [t + r.choice(["#", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 9, "|B", ""]) for t in texts * 3] + [None, "", " "]
    rows = [(i, texts[i % len(texts)], r.choice(["web", "web", "web", "book", None, ""])) for i in range(240)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 300, 2)] + [(None, 1, 1)]
    folder = _write(spark, scratch, documents=(rows, "doc_id bigint, text string, source string"), labels=(labels, "doc_id bigint, quality int, toxic int"))

    first, failed = {}, {}
    for i, text, _ in rows:
        failed[i] = _fails(text or "") | ({"E"} if first.setdefault(text or "", i) != i else set())
    good, toxic = ({x[0] for x in labels if x[k] == 1} for k in (1, 2))
    want, shapley = {}, Counter()
    members = defaultdict(list)
    for i, _, source in rows:
        members[source or ""].append(i)
    for part, ids in members.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in failed[i]}
                removed = failing & left
                left -= removed
                alone = {i for i in ids if failed[i] == {name}}
                shapley[part, name] += len(removed)
                want[part, order, step] = [len(left), len(removed), len(failing - removed), len(alone), len(removed & good), len(removed & toxic)]
    want = {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    found = queries.filter_interactions(spark, folder)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(x[:3]): tuple(x[3:]) for x in found.collect()} == want


def test_filters_take_odd_rows_and_no_rows(spark):
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 1)], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame([(3, "a", "x"), (3, "a", "x"), (None, "a", "x"), (None, "b", "x"), (None, "b", None)], "doc_id bigint, text string, source string")
    failed = sorted((x.id or 0, x.part, x.failed & 16) for x in filter_audit.judge(docs).collect())
    assert failed == [(0, "", 0), (0, "x", 0), (0, "x", 16), (3, "x", 0), (3, "x", 0)]
    assert filter_audit.audit(filter_audit.judge(docs), labels).count() == 2 * 600
    assert filter_audit.audit(filter_audit.judge(docs.limit(0)), labels).count() == 0


def test_bit_counts_equal_plain_sums():
    r = np.random.default_rng(7)
    words, group = r.integers(0, 1 << 32, 5000, dtype=np.uint32), np.sort(r.choice([0, 1, 1, 1, 1, 3, 4], 5000))
    want = np.zeros((6, 32), int)
    np.add.at(want, group, words[:, None] >> np.arange(32, dtype=np.uint32) & 1)
    assert (filter_audit.count_bits(words, group, 6) == want).all()


@pytest.mark.parametrize("block", [7, 8192])
def test_vector_query(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    r = random.Random(8)
    value = lambda: r.choice([0.0, 0.5, -0.25, 0.1, -0.1, 0.9999])
    rows = [(i, [value() for _ in range(r.choice([6, 6, 3]))]) for i in range(-100, 230)]
    rows += [(300, None), (301, [None, 0.5]), (302, [float("nan")]), (303, [float("-inf"), 1.0]), (400, []), (None, [0.5])]
    folder = _write(spark, scratch, embeddings=(rows, "vec_id bigint, embedding array<float>"))
    found = queries.closest_vectors(spark, folder)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    whole = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(x) for x in found.collect()} == want


def test_search_with_few_or_no_partners(spark):
    frame = spark.createDataFrame([(1, [2]), (1, [1]), (2, [3])], "id bigint, vector array<bigint>")
    assert sorted(tuple(x) for x in vector_search.search(frame, frame).collect()) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert vector_search.search(frame.limit(0), frame).count() == vector_search.search(frame, frame.limit(0)).count() == 0


def test_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert spelling.group_variants(spelling.count_words(docs)).count() >= 0
    assert filter_audit.judge(docs, part_col="lang").count() == len(documents())
