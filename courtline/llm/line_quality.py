"""Quality rules for documents, built from DataFrame functions only.

Two kinds of rules. The first look at one document: too few words, or too many words
inside repeated runs. The second look across documents: a line that many documents of
one host carry is boilerplate. Such lines are removed, and a document of which little
else is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import small_enough, written

SPACE = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Most boilerplate lines that are sent to every executor, about 8 MB of hashes.
BROADCAST_LINES = 1_000_000


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def line_keys(host: Column, text: Column) -> Column:
    """A hash per line of a host that ignores case and everything but letters; null for lines without letters."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line), host)))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules for single documents use. A null text counts as empty.

    For the words in repeated windows, sorted pairs of hash and place put equal windows
    side by side. Their places, in order, cover five words each, or fewer where the
    next one begins sooner. Each array has a column of its own, because a function
    over elements would compute an inlined array anew for every element.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    beside = lambda x, at: x["h"] == F.get("_ordered", at)["h"]
    steps = {
        "_words": words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        "_windows": F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW))),
        ),
        "_ordered": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
        "_places": F.array_sort(
            F.array_compact(
                F.transform("_ordered", lambda x, at: F.when(
                    F.coalesce(beside(x, at - 1), F.lit(False)) | F.coalesce(beside(x, at + 1), F.lit(False)), x["i"]
                ))
            )
        ),
        "_covered": F.transform(
            "_places", lambda place, at: F.least(F.coalesce(F.get("_places", at + 1) - place, F.lit(WINDOW)), F.lit(WINDOW))
        ),
    }
    counted = docs
    for name, value in steps.items():
        counted = counted.withColumn(name, value)
    return counted.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate("_covered", F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def distinct_lines(keys: Column) -> Column:
    """The set of a document's line hashes, in order."""
    return F.array_sort(F.array_distinct(F.array_compact(keys)))


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, most_documents: int) -> DataFrame:
    """Per document with such lines, the hashes of those that more than ``most_documents`` distinct ones of its host carry.

    Copies count once: ``document`` is a hash of the host and the set of lines. The
    frequent lines stay rows, so a host can have any number of them.
    """
    sets = written(
        docs.select(distinct_lines(line_keys(F.col(host_col), F.col(text_col))).alias("lines"))
        .select(F.xxhash64("lines").alias("document"), "lines")
        .where(F.size("lines") > 0)
        .dropDuplicates(["document"])
    )
    carried = sets.select("document", F.explode("lines").alias("line"))
    frequent = written(carried.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents).select("line"))
    return carried.join(small_enough(frequent), "line").groupBy("document").agg(F.collect_list("line").alias("boilerplate"))


def apply_line_rules(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    most_documents: int = 10,
    least_left: float = 0.2,
    least_words: int = 10,
    most_repeated: float = 0.2,
) -> DataFrame:
    """All columns of ``docs``, its measures, and the verdict of the rules.

    Added columns: those of :func:`text_measures`; ``base_failed`` (under ``least_words``
    words, or more than ``most_repeated`` of them in repeated runs); ``kept_text``, the
    text without lines that more than ``most_documents`` distinct documents of the host
    carry; ``left_share``, its characters in words as a share of all; and ``kept``, false if ``base_failed`` or if less than ``least_left`` of the text is left.
    Rows with a null host form a host of their own. A null text has no words and fails.
    Every row gets a verdict, repeated ids too. Columns of the input that bear one of
    the added names are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept_text", "left_share", "kept")
    docs = docs.drop(*(name for name in added if name not in (host_col, text_col)))
    found = written(boilerplate_lines(docs, host_col, text_col, most_documents))
    total = found.agg(F.sum(F.size("boilerplate"))).first()[0] or 0
    side = found.select(F.col("document").alias("_document"), F.col("boilerplate").alias("_removed"))
    side = F.broadcast(side) if total <= BROADCAST_LINES else side
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = text_measures(docs, text_col).withColumn("_keys", line_keys(F.col(host_col), text))
    left = keyed.withColumn("_document", F.xxhash64(distinct_lines(F.col("_keys")))).join(side, "_document", "left")
    kept_lines = F.filter(
        F.split(text, "\n"), lambda line, i: ~F.coalesce(F.array_contains("_removed", F.get("_keys", i)), F.lit(False))
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        left.withColumn("kept_text", F.when(F.size("_removed") > 0, F.array_join(kept_lines, "\n")).otherwise(text))
        .withColumn(
            "left_share",
            F.when(F.size("_removed") > 0, F.length(F.regexp_replace("kept_text", f"[{SPACE}]+", "")) / F.greatest("word_chars", F.lit(1))).otherwise(1.0),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("left_share") >= least_left))
        .drop("_document", "_keys", "_removed")
    )
