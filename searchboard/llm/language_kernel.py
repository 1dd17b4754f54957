"""Language identification with string kernels.

Two texts are compared by the byte n-grams (n up to ``MOST_BYTES``) that occur
in both: the blended-spectrum presence kernel |A & B| / sqrt(|A| |B|). A
Nystroem approximation over landmark texts makes kernel ridge regression, one
language against the rest, cheap to fit. Texts are then scored in batches: a
matrix of n-gram presence times one column of weights per language.

The model is fitted on at most ``PER_LANGUAGE`` labelled texts of each
language, chosen by a hash of their ids; each takes a few kilobytes. All texts
are scored whole, in tasks without any shuffle. A text that is null or has no
letter is ``und`` with score 0, as is every text when there are no labels. On
equal scores the language first in order wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchboard.llm.text_blocks import Block, blocks

MOST_BYTES = 3
FEATURE_BITS = 15
PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 0.01
ROWS_AT_ONCE = 512
#: Tasks hold n-gram presence, some 160 KB a text with its scores, for so many texts at a time.
TEXTS_AT_ONCE = 64
UNKNOWN = "und"


def _presence(block: Block) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows of a block with their matrix of n-gram presence, ``TEXTS_AT_ONCE`` at a time."""
    for a in range(0, len(block.offsets) - 1, TEXTS_AT_ONCE):
        offsets = block.offsets[a : a + TEXTS_AT_ONCE + 1]
        data = block.data[offsets[0] : offsets[-1]].astype(np.uint32)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        present = np.zeros((len(offsets) - 1, 1 << FEATURE_BITS), bool)
        code = np.zeros(len(data), np.uint32)
        for n in range(1, MOST_BYTES + 1):
            code = code[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
            inside = row[n - 1 :] == row[: len(data) - n + 1]
            place = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
            present[row[: len(data) - n + 1][inside], place[inside]] = True
        yield slice(a, a + len(offsets) - 1), present


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        for rows, present in _presence(block):
            grams = pa.array([r.tobytes() for r in np.packbits(present, axis=1)], pa.binary())
            yield pa.record_batch([pa.array(block.column("lang")[rows], pa.string()), grams], ["lang", "grams"])


def _unit(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _unpacked(packed: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(0, len(packed), ROWS_AT_ONCE):
        yield _unit(np.unpackbits(packed[at : at + ROWS_AT_ONCE], axis=1))


def fitted(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order and a weight for each n-gram and language, from rows (doc_id, text, lang)."""
    place = F.xxhash64("doc_id")
    named = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", place.alias("place"))
    # Only the lowest hashes, about four times as many as needed, go on to be ranked, however large a language is.
    low = (F.col("place") / F.lit(2.0**64) + 0.5) * F.col("count") < 4 * PER_LANGUAGE
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    ranked = named.join(F.broadcast(named.groupBy("lang").count()), "lang").where(low).withColumn("rank", F.row_number().over(first))
    ids = ranked.where(F.col("rank") <= PER_LANGUAGE)
    sample = labelled.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = sorted((r["lang"], bytes(r["grams"])) for r in sample.select("lang", "text").mapInArrow(_packed, "lang string, grams binary").collect())
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return [], np.zeros((1 << FEATURE_BITS, 0), np.float32)
    names = np.array([languages.index(lang) for lang, _ in rows])
    packed = np.frombuffer(b"".join(g for _, g in rows), np.uint8).reshape(len(rows), -1)
    marks = packed[np.arange(len(rows)) - np.searchsorted(names, names) < LANDMARKS_PER_LANGUAGE]
    # Texts are unpacked some hundred at a time, so memory doesn't grow with the number of languages but for the kernel itself.
    to_marks, among = (np.block([[a @ b.T for b in _unpacked(marks)] for a in _unpacked(own)]).astype(float) for own in (packed, marks))
    is_language = (names[:, None] == np.arange(len(languages))).astype(float)
    balance = (1 / np.bincount(names)[names])[:, None]
    ridge = to_marks.T @ (balance * to_marks) + RIDGE * among / len(rows) + 1e-9 * np.eye(len(marks))
    weights = np.linalg.solve(ridge, to_marks.T @ (balance * is_language))
    parts = (m.T @ weights[at * ROWS_AT_ONCE :][: len(m)] for at, m in enumerate(_unpacked(marks)))
    return languages, sum(parts).astype(np.float32)


def identified(documents: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``documents`` with lang_pred and score; the score is the ridge regression's value, cut to 0..1.

    Columns of these names in the input are replaced.
    """
    rows = documents.drop("lang_pred", "score")
    if not languages:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names, columns = np.array(languages, object), rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            known = block.column("has letter").astype(bool)
            values = (_unit(present) @ weights for _, present in _presence(block))
            best, score = (np.concatenate(x) for x in zip(*((v.argmax(axis=1), v.max(axis=1)) for v in values)))
            score = np.clip(score, 0, 1).astype(float)
            own = block.rows.columns[: len(columns)]
            yield pa.record_batch([*own, pa.array(np.where(known, names[best], UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))], [*columns, "lang_pred", "score"])

    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.withColumn("has letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)
