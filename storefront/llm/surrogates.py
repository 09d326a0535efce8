"""Replace personal data and secrets with keyed surrogates of the same type and format.

A surrogate depends on a secret key and on the value alone, so one value gets one surrogate
throughout the collection and mentions stay linked. Persons are found by a title or a phrase that
introduces a name; further mentions of their names in the same text are replaced too. Whatever the title
says of a name's gender only chooses its surrogate's ending, once for the whole collection. All distinct
values are then checked together: where two share a surrogate, or a surrogate is itself a value of the
collection, one of them is dealt anew, and made longer if need be, until all are distinct. Only documents with findings meet the
table of values; the others pass unchanged and are never shuffled.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.text_arrays import Texts, map_texts
from storefront.runtime import ensure_checkpoint_dir

MALE_TITLES = ["Mr", "Sir", "Herr", "Herrn", "Señor", "Monsieur", "Господин", "Κύριος", "Κύριε"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "Госпожа", "Κυρία"]
OTHER_TITLES = ["Dr", "Prof", "Professor", "Доктор", "Профессор", "Δρ", "Καθηγητής", "My name is", "my name is", "Name:", "Signed,", "Sincerely,"]
#: Lower-case words that belong to the name behind them.
PARTICLES = ["van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "ter", "ten", "zu", "bin", "ibn", "al", "el"]
#: Chinese titles follow the name; the first character before them that is one of these begins it.
HAN_TITLES = {"先生": "male", "女士": "female", "小姐": "female", "太太": "female", "教授": "", "博士": "", "医生": ""}
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严武戴莫孔向汤"

_UPPER = "".join(re.escape(c) for c in map(chr, [*range(0x250), *range(0x370, 0x530)]) if c.isupper())
_TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES, key=len, reverse=True))
_WORD = rf"(?!(?:{_TITLES})(?!\w))[{_UPPER}](?:[^\W\d_]|['’](?!s\b)(?=[^\W\d_])|-(?=[{_UPPER}]))+"
_NAME = re.compile(rf"(?:(?:{'|'.join(PARTICLES)}) )*(?P<name>{_WORD})|[{_UPPER}]\.")
_NAMES = rf"(?:(?:(?:{'|'.join(PARTICLES)}) )*{_WORD}|[{_UPPER}]\.)"
_PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<cloud_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    r"|\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?(?P<secret>[^\s\"',;]{6,})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)"
    r"|(?<!\w)(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\w)"
    r"|(?<![\w.])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w)"
)
_PERSON = re.compile(rf"(?<!\w)(?P<title>{_TITLES})(?!\w)\.?\s(?:(?:{_TITLES})(?!\w)\.? )*(?P<names>{_NAMES}(?: {_NAMES}){{0,2}})")
_HAN_PERSON = re.compile(rf"(?P<family>[{HAN_FAMILY_NAMES}])(?P<given>[\u4e00-\u9fff]{{0,2}}?)(?P<title>{'|'.join(HAN_TITLES)})")
#: What may follow a name within the word, as in "Millers".
_CASE_ENDING = "(?:s|S|а|у|е|ы|ом|ым|ой|ов)?"
_TRIGGER = np.zeros(256, dtype=bool)
_TRIGGER[list(b"0123456789@=:")] = True

_SYLLABLES = {
    "latin": ["ba", "de", "fi", "lo", "mu", "na", "re", "si", "to", "vu", "ka", "le", "mi", "no", "ru", "sa"],
    "cyrillic": ["ба", "де", "фи", "ло", "му", "на", "ре", "си", "то", "ву", "ка", "ле", "ми", "но", "ру", "са"],
    "greek": ["βα", "δε", "φι", "λο", "μυ", "να", "ρε", "σι", "το", "βυ", "κα", "λε", "μι", "νο", "ρυ", "σα"],
    "han": ["安", "宝", "成", "达", "恩", "凡", "光", "海", "吉", "可", "乐", "明", "宁", "平", "清", "仁"],
}
_ENDINGS = {
    ("latin", "male"): "n",
    ("latin", "female"): "na",
    ("cyrillic", "male"): "н",
    ("cyrillic", "female"): "на",
    ("greek", "male"): "ς",
    ("greek", "female"): "να",
}
_SCRIPTS = [("greek", "\u0370", "\u03ff"), ("cyrillic", "\u0400", "\u052f"), ("han", "\u4e00", "\u9fff")]

#: A name's value is its last word, without particles; gender is that of the title before a given name, or empty.
FINDING = T.StructType([T.StructField(n, T.IntegerType() if n in ("start", "end") else T.StringType()) for n in ("kind", "value", "start", "end", "gender")])


def _script(name: str) -> str:
    return next((script for script, low, high in _SCRIPTS if low <= name[-1] <= high), "latin")


def find(text: str) -> list[tuple[str, str, int, int, str]]:
    """(kind, value, start, end, gender) of every finding, in the order of the text."""
    out = []
    for m in _PATTERN.finditer(text):
        kind = m.lastgroup if m.lastgroup != "gap" else "card"
        out.append((kind, m[kind], *m.span(kind), ""))
    taken = bytearray(len(text))
    for _, _, start, end, _ in out:
        taken[start:end] = b"\1" * (end - start)

    def add(name: str, start: int, end: int, gender: str = "") -> None:
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            out.append((f"{_script(name)}_name", name, start, end, gender))

    names: set[str] = set()
    for m in _PERSON.finditer(text):
        gender = "male" if m["title"] in MALE_TITLES else "female" if m["title"] in FEMALE_TITLES else ""
        parts = list(_NAME.finditer(text, *m.span("names")))
        for part in parts:
            # the last name is the family's, the same for all who bear it
            name = part["name"] or part[0]
            add(name, *part.span(), gender if part is not parts[-1] else "")
            if part["name"]:
                names.add(name)
    whole: set[tuple[str, str]] = set()
    for m in _HAN_PERSON.finditer(text):
        add(m["family"], *m.span("family"))
        if m["given"]:
            add(m["given"], *m.span("given"), HAN_TITLES[m["title"]])
            whole.add((m["family"], m["given"]))
    if names:
        written = {form: name for name in names for form in (name.upper(), name)}
        forms = "|".join(map(re.escape, sorted(written, key=len, reverse=True)))
        for m in re.finditer(rf"(?<![^\W_])(?:{forms})(?={_CASE_ENDING}(?![^\W_]))", text):
            add(written[m[0]], *m.span())
    for family, given in whole:
        for m in re.finditer(family + given, text):
            add(family, m.start(), m.start() + 1)
            add(given, m.start() + 1, m.end())
    return sorted(out, key=lambda x: x[2])


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0, gender: str = "") -> str:
    """A value of the same kind and format, determined by the key.

    Every eighth attempt makes it longer, so that no format can run out of free values.
    """
    longer = attempt // 8
    seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest()
    stream = int.from_bytes(seed + hashlib.sha256(seed).digest() * (1 + len(value) // 24), "big")

    def take(n: int) -> int:
        nonlocal stream
        stream, one = divmod(stream, n)
        return one

    def like(text: str) -> str:
        hexadecimal = re.fullmatch(r"(?=.*[a-f])(?=.*[0-9])[0-9a-f]+", text)
        out = []
        for c in text:
            if hexadecimal:
                out.append("0123456789abcdef"[take(16)])
            elif c.isdigit():
                out.append(str(take(10)))
            elif c.isalpha():
                out.append(chr((65 if c.isupper() else 97) + take(26)))
            else:
                out.append(c)
        return "".join(out)

    if kind.endswith("_name"):
        script = kind.removesuffix("_name")
        if script == "han":
            return "".join(_SYLLABLES[script][take(16)] for _ in range(len(value) + longer))
        if value.endswith("."):  # an initial
            return _SYLLABLES[script][take(16)][0].upper() + "." * (1 + longer)
        parts = ["".join(_SYLLABLES[script][take(16)] for _ in range(3 + longer)).capitalize() for _ in value.split("-")]
        return "-".join(parts) + _ENDINGS.get((script, gender), "")
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{like(local)}{like('x' * longer)}@{like(domain.rpartition('.')[0])}.example"  # a domain that cannot exist
    if kind == "cloud_key":
        return value[:4] + "".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"[take(32)] for _ in range(len(value) - 4 + longer))
    if kind == "ip":
        return ".".join(str(1 + take(254)) for _ in range(4 + longer))
    if kind == "card":
        body = [int(c) for c in value[0] + like(value[1:]) if c.isdigit()][:15]
        total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(body))
        digits = iter([*body, -total % 10])
        return "".join(str(next(digits)) if c.isdigit() else c for c in value) + like("0" * longer)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        return country + like(value[len(country) :] + "0" * longer)
    return like(value + "x" * longer)


def detect(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Column ``row`` (the input row) and its ``findings``."""

    def work(texts: Texts) -> list[pa.Array]:
        found = []
        marks = np.append(0, np.cumsum(_TRIGGER[texts.data]))[texts.offsets]
        for i in range(len(texts)):
            text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
            found.append(find(text) if marks[i + 1] > marks[i] or _PERSON.search(text) or _HAN_PERSON.search(text) else [])
        return [pa.array([[dict(zip(FINDING.names, f, strict=True)) for f in x] for x in found], T_FINDINGS)]

    return map_texts(docs, [T.StructField("findings", T.ArrayType(FINDING))], work, text_col)


T_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("gender", pa.string())]))


def assign(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate), distinct within each kind and never a value of the collection.

    ``values`` has kind, value and, for names, gender. A name has the gender that most of its titles say. Initials are
    too few to be distinct and may share surrogates.
    """
    ensure_checkpoint_dir(values.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            new = [surrogate(kind, value, key, attempt, gender) for kind, value, gender, attempt in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(new, pa.string())], names=["kind", "value", "gender", "attempt", "surrogate"])

    schema = "kind string, value string, gender string, attempt int, surrogate string"
    is_initial = F.col("kind").endswith("_name") & F.col("value").endswith(".")
    lean = F.count_if(F.col("gender") == "male") - F.count_if(F.col("gender") == "female")
    values = values if "gender" in values.columns else values.withColumn("gender", F.lit(""))
    originals = values.groupBy("kind", "value").agg(F.when(lean > 0, "male").when(lean < 0, "female").otherwise("").alias("gender"))
    dealt = originals.withColumn("attempt", F.lit(0)).mapInArrow(deal, schema).checkpoint()
    while True:
        checked = dealt.where(~is_initial)
        shared = checked.groupBy("kind", "surrogate").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        taken = checked.select("kind", F.col("value").alias("surrogate")).join(checked.select("kind", "surrogate").distinct(), ["kind", "surrogate"], "left_semi")
        again = shared.unionByName(taken.withColumn("first", F.lit(None).cast("string"))).groupBy("kind", "surrogate").agg(
            F.max("first").alias("first"), F.max(F.col("first").isNull()).alias("taken")
        )
        if again.isEmpty():
            return dealt.select("kind", "value", "surrogate")
        flagged = dealt.join(again, ["kind", "surrogate"], "left").withColumn("lost", ~is_initial & F.coalesce(F.col("taken") | (F.col("value") != F.col("first")), F.lit(False)))
        renewed = flagged.where("lost").select("kind", "value", "gender", F.col("attempt") + 1).mapInArrow(deal, schema)
        dealt = flagged.where("not lost").select(*dealt.columns).unionByName(renewed).checkpoint()


def replace(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Column ``row``, the input row with its text rewritten, and ``n_replaced``.

    Null and empty texts stay as they are, as does every text without findings.
    """
    found = detect(docs, text_col)
    text = F.col(f"row.`{text_col}`")
    dealt = assign(found.select(F.explode("findings").alias("f")).select("f.kind", "f.value", "f.gender"), key)
    clean = found.where(F.size("findings") == 0).select("row", F.lit(0).cast("bigint").alias("n_replaced"))
    hit = found.where(F.size("findings") > 0).withColumn("text_key", F.xxhash64(text))
    values = hit.select("text_key", F.explode("findings").alias("f")).select("text_key", "f.kind", "f.value").distinct()
    pairs = values.join(dealt, ["kind", "value"]).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\n", "kind", "value"), "surrogate"))).alias("surrogates")
    )
    # pieces between findings, each followed by the finding's surrogate, then the rest; a name in capitals stays in capitals
    dealt_for = lambda f: F.col("surrogates")[F.concat_ws("\n", f["kind"], f["value"])]
    own = lambda f: F.substring(text, f["start"] + 1, f["end"] - f["start"])
    as_written = lambda f: own(f).endswith(f["value"])  # a name may have particles before it
    piece = lambda f, i: F.concat(
        F.substring(text, F.when(i == 0, 0).otherwise(F.col("findings")[i - 1]["end"]) + 1, f["start"] - F.when(i == 0, 0).otherwise(F.col("findings")[i - 1]["end"])),
        F.when(as_written(f), dealt_for(f)).otherwise(F.upper(dealt_for(f))),
    )
    last = F.element_at("findings", -1)["end"]
    rewritten = F.concat(F.array_join(F.transform("findings", piece), ""), F.substring(text, last + 1, F.length(text)))
    changed = hit.join(pairs, "text_key").select(F.col("row").withField(f"`{text_col}`", rewritten).alias("row"), F.size("findings").cast("bigint").alias("n_replaced"))
    return clean.unionByName(changed)
