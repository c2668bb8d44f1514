"""Scores texts for toxicity by a weighted lexicon.

The lexicon holds word beginnings. Their weights come from labelled documents: how much
more often a beginning occurs in toxic ones. Texts are folded first, so that look-alike
letters and digits in place of letters do not hide a word, and then searched by an
Aho-Corasick automaton. A match inside an exception phrase does not count, and the sum
of weights is set against the text's length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, written

#: Letters of other scripts, and digits and signs, that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d", "к": "k", "м": "m", "т": "t",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Signs that separate words.
SEPARATORS = "\t\n\x0b\x0c\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„’…–—"
#: Harmless phrases around words that a lexicon may hold.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "take out the trash", "clown fish", "clownfish",
    "pond scum", "sore loser rule", "idiot proof", "idiot light",
)
STEM_LENGTHS = (4, 5, 6)

FOLDS = str.maketrans(LOOKALIKES | dict.fromkeys(SEPARATORS, " "))


def folded(text: str) -> str:
    """Lower case, look-alikes as Latin letters, separators as spaces, one space at each end."""
    return f" {text.lower().translate(FOLDS)} "


def stems(text: str) -> dict[str, int]:
    """Each word beginning in a text, with a hash of the words around its first place."""
    words = folded(text).split()
    found: dict[str, int] = {}
    for at, word in enumerate(words):
        for length in STEM_LENGTHS:
            if len(word) >= length and word[:length] not in found:
                found[word[:length]] = zlib.crc32(" ".join(words[max(0, at - 2) : at + 2]).encode())
    return found


class Lexicon:
    """Weighted word beginnings and exception phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for stem, weight in weights.items():
            self.automaton.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in exceptions:
            words = " ".join(folded(phrase).split())
            self.automaton.add_word(f" {words} ", (len(words) + 2, None))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Weight of all matches over the logarithm of the text's length; the heaviest beginning of a word counts."""
        plain = folded(text)
        heaviest: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(plain):
                start = end - length + 1
                if weight is None:
                    excused.append((start, end))
                else:
                    heaviest[start] = max(weight, heaviest.get(start, 0.0))
        total = sum(
            weight for start, weight in heaviest.items() if not any(low <= start < high for low, high in excused)
        )
        return total / math.log(100 + len(plain))


def fitted_line(values: Sequence[float], labels: Sequence[int]) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, slightly drawn to zero, by Newton's method."""
    x = np.column_stack((np.ones(len(values)), np.array(values, float)))
    y, line = np.array(labels, float), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        pull = 0.01 * line
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - y) + pull)
    return float(line[0]), float(line[1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    least_documents: int = 3,
    least_weight: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> tuple[dict[str, float], tuple[float, float]]:
    """Weights of word beginnings, and the line from density to log odds.

    ``labels`` are the rows to learn from, of which ``sample_rows`` at most are used,
    chosen by a hash of their ids. A beginning needs ``least_documents`` toxic documents
    with different words around it, so copies of one document do not make a lexicon.
    Without toxic rows the lexicon is empty. A repeated id is toxic if any row says so.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    )
    # The sample is bounded, so it can go to every executor.
    texts = written(docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col("_label").alias("label")
    ))
    sizes = {row.label: row.n for row in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def around(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            yield from stems(text).items()

    toxic = map_batches(texts.where("label = 1").select("text"), around, "stem string, around long").distinct()
    counts = {
        row.stem: row.n
        for row in toxic.groupBy("stem").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents).collect()
    }
    wanted = docs.sparkSession.sparkContext.broadcast(set(counts))

    def clean_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = dict.fromkeys(wanted.value, 0)
        for (text,) in rows:
            for stem in wanted.value.intersection(stems(text)):
                seen[stem] += 1
        yield from seen.items()

    clean = map_batches(texts.where("label = 0").select("text"), clean_counts, "stem string, n long")
    found = {row.stem: row.n for row in clean.groupBy("stem").agg(F.sum("n").alias("n")).collect()}
    base = math.log((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))
    weights = {
        stem: weight for stem, n in sorted(counts.items())
        if (weight := math.log((n + 0.5) / (found.get(stem, 0) + 0.5)) + base) >= least_weight
    }

    def measured(rows: Iterator[tuple]) -> Iterator[tuple]:
        lexicon = Lexicon(weights)
        for text, label in rows:
            yield lexicon.density(text), label

    points = map_batches(texts, measured, "density double, label int").collect()
    return weights, fitted_line([p.density for p in points], [p.label for p in points])


def score_toxicity(
    docs: DataFrame, weights: dict[str, float], line: tuple[float, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that the text is toxic.

    A null text counts as empty and scores as a text without matches. An input column
    named score is replaced.
    """
    intercept, slope = line
    docs = docs.drop("score")
    names = docs.columns
    at = names.index(text_col)

    def scored(rows: Iterator[tuple]) -> Iterator[tuple]:
        lexicon = Lexicon(weights)
        for row in rows:
            odds = intercept + slope * lexicon.density(row[at] or "")
            yield *row, 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return map_batches(docs, scored, f"{schema}, score double")
