"""Languages by string kernels: texts are alike if they hold the same short character runs.

The kernel counts the runs of one to four characters that two texts share,
whatever their number in each (a presence kernel over a blended spectrum), over
the root of the product of both texts' own counts. Ridge regression, one
language against the rest, works on the texts' kernels with a few landmarks (the
Nyström method), so fitting doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: For texts without letters, and for all texts if nothing could be learnt.
UNDETERMINED = "und"
_LONGEST_RUN = 4
_BITS = 17
_CHARACTERS_AT_ONCE = 1 << 20
#: Odd numbers that spread runs over the buckets, one for each length of run.
_SPREAD = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket of character runs and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray


class _Runs:
    """Finds the buckets of a text's character runs; reuses one table of marks."""

    def __init__(self):
        self._marks = np.zeros(1 << _BITS, dtype=bool)

    def __call__(self, text: str) -> np.ndarray:
        """The buckets of all runs in the whole text in lower case, each once."""
        spaced = f" {text.lower()} "
        for begin in range(0, len(spaced), _CHARACTERS_AT_ONCE):
            part = spaced[begin:begin + _CHARACTERS_AT_ONCE + _LONGEST_RUN - 1]
            characters = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            runs = np.zeros_like(characters)
            for length, spread in enumerate(_SPREAD, 1):
                if len(characters) < length:
                    break
                end = len(characters) - length + 1
                runs = (runs[:end] ^ characters[length - 1:]) * np.uint32(spread)
                runs ^= runs >> np.uint32(15)
                self._marks[runs >> np.uint32(32 - _BITS)] = True
        found = np.flatnonzero(self._marks)
        self._marks[found] = False
        return found


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _sample(labelled: DataFrame, label: str, per_language: int) -> DataFrame:
    """Up to ``per_language`` different texts of each language, those with the lowest hashes: ``label, rank, runs``.

    Hashes alone are ranked. Whole texts are only read again for the chosen
    ones, and each is sent on as one bit for each bucket, however long it is.
    """
    texts = labelled.select(F.col(label).alias("label"), "text", F.xxhash64("text").alias("hash")).where(
        F.col("label").isNotNull() & (F.length("text") > 0))
    lowest = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = (texts.select("label", "hash").distinct().withColumn("rank", lowest)
              .where(F.col("rank") <= per_language))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _Runs()

        def packed(text: str) -> bytes:
            marks = np.zeros(1 << _BITS, dtype=bool)
            marks[runs(text)] = _has_letter(text)
            return np.packbits(marks).tobytes()

        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "rank": batch["rank"], "runs": [*map(packed, batch["text"])]})

    return (texts.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "rank").agg(F.first("text").alias("text"))
            .mapInPandas(mark, "label string, rank int, runs binary"))


def fit_languages(labelled: DataFrame, label: str, per_language: int = 400, landmarks: int = 60,
                  penalty: float = 1e-3) -> LanguageModel:
    """Learns to tell the values of the column ``label`` by ``text``.

    Fitted on a bounded sample: ``per_language`` different texts of each language,
    of which the first ``landmarks`` are also the landmarks; 16 kB of each reach the
    driver. Labels must be few, as languages are. Rows with a NULL label or a text
    without letters teach nothing; copies count once.
    """
    rows = _sample(labelled, label, per_language).toPandas().sort_values(["label", "rank"])
    marks = np.array([np.frombuffer(runs, dtype=np.uint8) for runs in rows["runs"]],
                     dtype=np.uint8).reshape(len(rows), (1 << _BITS) // 8)
    sizes = np.bitwise_count(marks).sum(axis=1, dtype=np.float32)
    rows, marks, sizes = rows[sizes > 0], marks[sizes > 0], sizes[sizes > 0]
    languages = tuple(sorted(set(rows["label"])))
    if not languages:
        return LanguageModel((), np.zeros((1 << _BITS, 0), dtype=np.float32))

    def scaled(chosen: np.ndarray) -> np.ndarray:
        return np.unpackbits(marks[chosen], axis=1).astype(np.float32) / np.sqrt(sizes[chosen])[:, None]

    marked = scaled(np.flatnonzero(rows["rank"] <= landmarks))
    kernel = np.concatenate([scaled(part) @ marked.T for part in np.array_split(
        np.arange(len(rows)), len(rows) // 100 + 1)]).astype(np.float64)
    among = (marked @ marked.T).astype(np.float64)
    targets = (rows["label"].to_numpy()[:, None] == np.array(languages, dtype=object)).astype(np.float64)
    ridge = kernel.T @ kernel + penalty * len(rows) * (among + 1e-6 * np.eye(len(among)))
    shares = np.linalg.solve(ridge, kernel.T @ targets)
    # A text's kernels with the landmarks times their shares, as one product for all texts to come.
    return LanguageModel(languages, marked.T @ shares.astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score`` (0 to 1), by the whole ``text``.

    A NULL text or one without a letter is ``und`` with score 0. Of languages that
    score alike, the first in order of their names wins. Columns ``lang_pred`` and
    ``score`` of the input are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        runs, languages, weights = _Runs(), np.array([*shared.value.languages, UNDETERMINED]), shared.value.weights
        for texts in batches:
            scores = np.zeros((len(texts), len(languages)))
            for row, text in zip(scores, texts):
                if len(languages) > 1 and _has_letter(text):
                    found = runs(text)
                    row[:-1] = weights[found].sum(axis=0) / np.sqrt(len(found))
                    row[-1] = -np.inf
                else:
                    row[:-1] = -np.inf
            best = scores.argmax(axis=1)
            yield pd.DataFrame({"lang_pred": languages[best], "score": scores.max(axis=1).clip(0, 1)})

    return (documents.withColumn("_language", predict("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))
