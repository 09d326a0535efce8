"""The queries over whole tables against plain versions, digests and column names included. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from storefront.llm import queries
from tests.llm.samples import documents


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(12)
    out = {r[0]: r[1] for r in documents(8) if r[0] is not None}
    passage = " ".join(f"w{r.randint(0, 400)}" for _ in range(90))
    return out | {500 + i: f"{i} before {passage} after {i * i}" for i in range(3)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, [None, "en", "de"][i % 3], "web") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(f"b{i}", " ".join(words(texts[500])[5 + i : 20 + 4 * i])) for i in range(4)] + [("short", "Before"), ("none", None), ("never", "not in any text")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = ["http://A.Example.net/en/x?q#f", "https://example.net/de", "ftp://x.org/fr/", "http://org/fr", "no url", None, "http://example.com/de/a", "x://example.com?/de/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_of(frame, columns: str) -> set[tuple]:
    assert frame.columns[: len(columns.split())] == columns.split()
    return {tuple(r)[: len(columns.split())] for r in frame.collect()}


def test_phrases(spark, folder, texts):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        own = words(texts[i])
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    want = set()
    for i, text in texts.items():
        own = words(text)
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(13)}
        want.add((i, len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))))
    assert rows_of(queries.repeated_phrases(spark, folder), "doc_id n_words n_removed kept_sha256") == want


def test_strings(spark, folder, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    want = set()
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        want.add((i, len(text), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(c for c, g in zip(text, gone, strict=True) if not g))))
    assert rows_of(queries.repeated_strings(spark, folder), "doc_id n_bytes n_removed n_spans kept_sha256") == want


def test_passages(spark, folder, texts):
    split = lambda text: re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    items = {r.item_id: split(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    want = set()
    for i, text in texts.items():
        own, hit, found = split(text), set(), set()
        for name, item in items.items():
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(name)
        want.add((i, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert rows_of(queries.benchmark_passages(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated") == want


def test_near_copies(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        own = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert rows_of(queries.near_copies(spark, folder), "doc_id n_shingles component_id kept") == want


def test_tokens(spark, folder, texts):
    found = rows_of(queries.document_tokens(spark, folder, os.environ["TOKENIZER_DIR"]), "doc_id n_tokens ids_sha256 decoded_sha256")
    assert {(i, decoded) for i, _, _, decoded in found} == {(i, sha(text or "")) for i, text in texts.items()}
    assert {(n, ids) for i, n, ids, _ in found if not texts[i]} == {(0, sha(""))}


def test_languages(spark, folder, texts):
    found = rows_of(queries.document_languages(spark, folder), "doc_id held_out lang_pred score")
    assert {(i, held) for i, held, *_ in found} == {(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in texts}
    assert {lang for _, _, lang, _ in found} <= {"en", "de", "und"}


def test_quality(spark, folder, texts):
    found = rows_of(queries.document_quality(spark, folder), "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert {r[:3] for r in found} == {(i, len(words(t)), sum(map(len, words(t)))) for i, t in texts.items()}
    assert all(r[6] == (r[1] < 50 or 100 * r[5] > 50 * r[1]) and not (r[6] and r[7]) for r in found)


def test_urls(spark, folder):
    found = {r[0]: r[1:] for r in rows_of(queries.page_url_verdicts(spark, folder), "page_id host path rule verdict")}
    assert [found[i][:3] for i in range(8)] == [
        ("a.example.net", "/en/x", "example.net/en/"),
        ("example.net", "/de", "net/"),
        ("x.org", "/fr/", "org/fr/"),
        ("org", "/fr", None),
        ("", "", None),
        ("", "", None),
        ("example.com", "/de/a", "example.com/de/"),
        ("example.com", "", None),
    ]
    assert [found[i][3] for i in (0, 1, 2, 6)] == ["allow", "block", "allow", "block"]
