"""Line-first cleaning: judge every line, drop the bad ones, reject texts that lose too much.

A line is dropped when it has

* odd punctuation: a mark other than ordinary sentence punctuation for every
  second word or more (``word*** word$$$``, ``SHOUTED!! WORDS!!``);
* navigation: a separator such as ``|`` for every third word or more;
* boilerplate: one of a few phrases of page furniture in a line of at most
  ``BOILERPLATE_CHARS`` characters.

A text is kept when it passes the base rules (enough words, not mostly
repeated three-word windows) and its dropped lines hold at most
``max_lost`` of its word characters.

Everything is built-in SQL functions over one row at a time: one scan, no
shuffle, and no group that could be skewed. Repeated windows are found by
sorting their hashes, so a long text costs n log n.

Null and empty texts have no words and are rejected. Repeated rows get equal
results. Other columns of the input are left alone; the added ones replace
columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.storage import BLANKS, computed, given

#: Columns that ``judge_texts`` adds.
ADDED = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_share", "base_failed", "kept",
    "clean_text",
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BOILERPLATE_CHARS = 200

#: Phrases of page furniture, lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "sign in to", "log in to", "subscribe to our", "click here to",
    "share this page", "back to top", "skip to content",
)

_WORD = f"[^{BLANKS}]+"
#: Marks that ordinary sentences have rarely or never.
_ODD_MARK = r"[!#$%&*<=>\\^`{|}~\[\]»›•·]"
#: A subset of the odd marks.
_SEPARATOR = r"[|»›•·>]"


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Windows are sorted by their hash and position, so equal windows become neighbours.
    """

    def covered(windows: Column) -> Column:
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        again = F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))
        # Each window covers three words, less what the next repeated window covers again.
        steps = lambda at: F.transform(at, lambda p, k: F.least(F.lit(3), F.get(at, k + 1) - p))
        return given(
            F.sort_array(F.transform(again, lambda x: x["place"])),
            lambda at: F.aggregate(steps(at), F.lit(0), lambda a, b: a + b),
        )

    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))
    return given(F.sort_array(F.transform(words, window)), covered)


def _bad_line(line: Column) -> Column:
    words = F.regexp_count(line, F.lit(_WORD))
    odd = F.regexp_count(line, F.lit(_ODD_MARK)) * 2 >= F.greatest(words, F.lit(2))
    navigation = F.regexp_count(line, F.lit(_SEPARATOR)) * 3 >= F.greatest(words, F.lit(3))
    short = F.length(line) <= BOILERPLATE_CHARS
    furniture = short & F.lower(line).rlike("|".join(BOILERPLATE))
    return (line.rlike(_ODD_MARK) & (odd | navigation)) | furniture


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[{BLANKS}]+", "")).cast("long")


def judge_texts(df: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """Add the counts, ``lost_share``, ``base_failed``, ``kept`` and ``clean_text`` to every row."""
    columns = [c for c in df.columns if c not in ADDED]
    df = df.withColumn("__text", F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    words = F.regexp_extract_all("__text", F.lit(_WORD), F.lit(0))
    lines = F.filter(F.split("__text", "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    df = computed(
        df,
        __by_word=given(
            words,
            lambda w: F.struct(
                F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_window_words(w).alias("again")
            ),
        ),
        __by_line=given(
            lines,
            lambda l: F.struct(
                (F.size(l) - F.size(F.array_distinct(l))).alias("again"),
                F.array_join(F.filter(l, lambda x: ~_bad_line(x)), "\n").alias("good"),
                F.array_join(F.filter(l, _bad_line), " ").alias("bad"),
            ),
        ),
    )
    df = computed(
        df,
        n_words=F.col("__by_word.n").cast("long"),
        word_chars=F.col("__by_word.chars").cast("long"),
        lost_chars=_word_chars(F.col("__by_line.bad")),
        n_symbols=(F.length("__text") - F.length(F.regexp_replace("__text", "[#*$%&|<>]+", ""))).cast("long"),
        n_dup_lines=F.col("__by_line.again").cast("long"),
        n_repeat_words=F.col("__by_word.again").cast("long"),
        clean_text=F.col("__by_line.good"),
    )
    lost = F.when(F.col("word_chars") > 0, F.col("lost_chars") / F.col("word_chars")).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (
        df.withColumn("lost_share", lost)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
        .select(*[F.col(f"`{c}`") for c in columns], *ADDED)
    )


def keep_clean(df: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """The rows that pass, with ``text`` cut to its good lines and all other columns as they were."""
    columns = df.columns
    whole = df.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("__row"), F.col(f"`{text}`").alias("__body"))
    judged = judge_texts(whole, "__body", max_lost).where("kept")
    return judged.select(*[F.col("clean_text" if c == text else f"__row.`{c}`").alias(c) for c in columns])


def quality_verdicts(df: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """One row per document: its word, symbol and repetition counts, and whether it is kept."""
    judged = judge_texts(df.select("doc_id", "text"), max_lost=max_lost)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share",
    )
