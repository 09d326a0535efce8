"""Small document tables with copies, shared passages and odd rows, all made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, row string, n_removed int"
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "ш", "日", "x1"]


def _words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(n)]


def _prose(r: random.Random, n: int) -> str:
    words = _words(r, n)
    return " ".join(w.capitalize() + r.choice(["", "", ",", ".", ".\n"]) if r.random() < 0.3 else w for w in words)


def documents(seed: int = 1) -> list[tuple]:
    """Rows of ``SCHEMA``; the last two columns bear names that results use too."""
    r = random.Random(seed)
    passage = _prose(r, 70)
    texts: list[str | None] = [_prose(r, r.randint(1, 300)) for _ in range(25)]
    for text in texts[:8]:
        changed = text.split(" ")
        for _ in range(r.randint(0, 3)):
            changed[r.randrange(len(changed))] = "changed"
        texts += [text, " ".join(changed)]
    texts += [_prose(r, 40) + passage + _prose(r, 30) for _ in range(4)]
    texts += [None, None, "", "", " \n\t ", "one", "one", "One", "two words", "a" * 900, "b" * 410, "!?", "\n\n\n", "😀 it's we'll  don't '''", _prose(r, 6000)]
    ids: list[int | None] = list(range(100, 100 + len(texts)))
    r.shuffle(ids)
    rows = [(i, text, "xx", "clash", 7) for i, text in zip(ids, texts, strict=True)]
    rows += [rows[0], rows[3], (rows[5][0], rows[6][1], "xx", "clash", 7), (None, rows[7][1], None, None, None), (None, "no id here", None, None, None)]
    r.shuffle(rows)
    return rows


def framed_lines() -> list[str]:
    """150 pairs of similar lines. All lines share their first 30 words, but are too different from those of other pairs."""
    r = random.Random(17)
    word = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    frame, lines = [word() for _ in range(30)], []
    for _ in range(150):
        own = [word() for _ in range(16)]
        lines += [" ".join([*frame, *words]) for words in (own, [w[:3] + "é" + w[4:] for w in own])]  # no 7 bytes of their own in common
    return lines
