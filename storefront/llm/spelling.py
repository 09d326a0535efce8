"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets an end mark and is turned round to all its rotations, which are then sorted. A
rotation that begins behind an edited character ends with it. So two words that differ in one replaced
character have rotations that agree in all but the last character, and a word that lacks the character
has a rotation that is just the part they agree in. Each such group is scanned once. It holds a word for
each character of the alphabet at most, and one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Ends each word; no word may hold it.
END = "\0"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, typo_every: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, A-Z in lower case, and how often each occurs.

    With ``typo_every``, one in so many pairs of document and word loses a letter, chosen by a checksum
    of both: a known share of misspelt words to test corrections on. Shorter and rarer words are
    left out after that. Null texts have no words; a null id counts as an empty one.
    """
    text = F.translate(F.col(f"`{text_col}`"), UPPER, UPPER.lower())
    own = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    words = docs.select(own.alias("id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    if typo_every:
        h = F.crc32(F.concat("id", F.lit(":"), "word").cast("binary"))
        at = (h % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(h % typo_every == 0, shorter).otherwise(F.col("word")).alias("word"))
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(shared, whole, indel, word, n): each word's rotations, whole and without their last character.

    ``indel`` is set where leaving out that character counts as a deletion: in a run of equal
    characters only for the last, so that each pair of words meets once.
    """
    size = F.length("word")
    twice = F.concat("word", F.lit(END), "word", F.lit(END))
    part = lambda start, length: F.substring(twice, start, length)
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(part(i, size + 1).alias("shared"), F.lit(True).alias("whole"), F.lit(True).alias("indel")))
    cut = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(part(i + 1, size).alias("shared"), F.lit(False).alias("whole"), (part(i, F.lit(1)) != part(i + 1, F.lit(1))).alias("indel")),
    )
    return words.where(size > 0).select(F.explode(F.concat(whole, cut)).alias("r"), "word", "n").select("r.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words are one edit away, and the most frequent of them.

    ``best`` holds ``less`` (its count, negated) and ``word``; of equally frequent ones the smallest wins.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "indel")
    groups = rotations(words).withColumn("members", F.collect_list(member).over(Window.partitionBy("shared"))).where(F.size("members") > 1)

    def is_near(m: Column) -> Column:
        replaced = ~F.col("whole") & ~m["whole"] & (m["word"] != F.col("word"))
        return replaced | ((F.col("whole") != m["whole"]) & F.col("indel") & m["indel"])

    found = groups.select("word", F.filter("members", is_near).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda m: F.struct(m["less"].alias("less"), m["word"].alias("word"))))
    return found.select("word", F.size("near").alias("n"), best.alias("best")).groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins at each word ends; ``forms`` has word and form, or null.

    Chains must not be circular. Each step doubles the length followed.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further.where("root != next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with its more frequent form and the root of its group.

    ``words`` has distinct ``word`` and their counts ``n``; null and empty words are left out. Two words are near if
    one inserted, deleted or replaced character turns one into the other. A word's ``form`` is its most
    frequent near word, the smallest of equally frequent ones, if that occurs ``ratio`` times (2 or more) as often;
    ``root`` follows forms to the last. Returns word, n, n_near, form, form_n and root.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where("word != ''").select("word", "n").checkpoint()
    known = words.join(near_words(words), "word", "left")
    fits = -F.col("best.less") >= ratio * F.col("n")
    formed = known.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, F.col("best.word")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    return formed.join(follow(formed), "word")
