"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A text belongs
to the language whose order its own most frequent n-grams match best, measured
by how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import unused_name
from tessera.llm.tokens import text_slices

#: Bits of a code point, so that three of them fit in 64 bits.
BITS = 21
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters within the text's lower-cased words, a word's edges included, as integers."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]]).astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    two = (points[:-1] << BITS) | points[1:]
    three = ((two[:-1] << BITS) | points[2:])[points[1:-1] != 0]
    return np.concatenate([points[points != 0], two, three])


def learn_profiles(labelled: DataFrame, size: int = 600) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``labelled`` (``text``, ``lang``), most frequent first.

    Counts cover every whole text. Rows with a null in either column teach
    nothing. What reaches the driver is ``size`` numbers for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            languages = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(languages)):
                grams, n = np.unique(ngrams("\n".join(texts[languages == lang])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * grams.size, pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    rows = labelled.select("lang", "text").dropna().mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in ranked.select("lang", "gram", "place").collect():
        profiles.setdefault(row["lang"], []).append((row["place"], row["gram"]))
    return {lang: np.array([gram for _, gram in sorted(found)], np.int64) for lang, found in sorted(profiles.items())}


def identify(text: str | None, profiles: dict[str, np.ndarray], places: tuple[np.ndarray, np.ndarray]) -> tuple[str, float]:
    """The language whose profile is closest, and 1 less the distance as a share of the largest possible one."""
    grams, n = np.unique(ngrams(text or ""), return_counts=True)
    known, table = places
    if not known.size or not grams.size:
        return UNKNOWN, 0.0
    size = table.max()
    top = np.argsort(-n, kind="stable")[:size]
    # n-grams that are equally frequent share their mean place
    first = np.flatnonzero(np.concatenate([[True], np.diff(n[top]) != 0]))
    width = np.diff([*first, top.size])
    own = np.repeat(first + (width - 1) / 2, width)
    at = np.minimum(np.searchsorted(known, grams[top]), known.size - 1)
    there = np.where((known[at] == grams[top])[:, None], table[at], size)
    away = np.where(there < size, np.minimum(np.abs(there - own[:, None]), size), size).sum(axis=0)
    best = int(np.argmin(away))
    return list(profiles)[best], float(1 - away[best] / (size * top.size))


def place_table(profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the profiles in ascending order, and the place of each in every profile (the longest's size if absent)."""
    if not profiles:
        return np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
    known = np.unique(np.concatenate(list(profiles.values())))
    table = np.full((known.size, len(profiles)), max(p.size for p in profiles.values()), np.int64)
    for i, profile in enumerate(profiles.values()):
        table[np.searchsorted(known, profile), i] = np.arange(profile.size)
    return known, table


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the two columns ``names``, the language and its score (0 to 1, higher is closer) to ``docs``, read from the whole text alone.

    A null text, and one without letters, is ``und`` with score 0; so is every
    text if there are no profiles. Equal distances go to the language first in
    alphabetical order. All rows and columns stay; columns of ``docs`` that are
    named as a result are replaced. An empty table gives no rows.
    """
    rest = [c for c in docs.columns if c.lower() not in {name.lower() for name in names}]
    types, places = dict(docs.dtypes), place_table(profiles)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rest.index(text_col)):
            found = [identify(t.as_py(), profiles, places) for t in batch.column(rest.index(text_col))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], [*rest, *names]
            )

    schema = ", ".join(f"`{c}` {types[c]}" for c in rest) + f", `{names[0]}` string, `{names[1]}` double"
    return docs.select(*rest).mapInArrow(run, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no language can be identified; profiles come from its own ``lang`` labels.

    Without any label, all texts together make one profile, so only texts
    without letters go. All columns stay as they were, whatever their names. An
    empty table gives no rows.
    """
    profiles = learn_profiles(docs) or learn_profiles(docs.withColumn("lang", F.lit("any")))
    names = unused_name(docs, "found_lang"), unused_name(docs, "found_score")
    found = identify_languages(docs, profiles, names=names)
    return found.filter(F.col(names[0]) != UNKNOWN).select(*docs.columns)
