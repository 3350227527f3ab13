"""Labelled samples for training, held-out folds and score calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.ragged import limit_batches, text_chunks

FOLDS = 5
#: Of longer texts only the first whole lines are used for training (all of them for scoring), which bounds the sample's memory.
MOST_SAMPLE_CHARS = 12_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def first_lines(text: Column, most: int = MOST_SAMPLE_CHARS) -> Column:
    """The whole lines within the first ``most`` characters; the characters themselves where no line with words fits."""
    begin = F.substring(text, 1, most)
    lines = F.regexp_replace(begin, r"\n[^\n]*\z", "")
    return F.when(F.length(text) <= most, text).when(lines.rlike(r"\S"), lines).otherwise(begin)


def training_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents per label, outside the held-out fold.

    The documents are drawn by a hash of their id, so the same table gives the
    same sample.  Texts over MOST_SAMPLE_CHARS are drawn only where a label has too
    few shorter ones, and give their first whole lines up to that length.  Only the drawn ids, a bounded number, are sent to the tasks.
    """
    known = labels.where(F.col(target).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    known = known.select(F.col(id_col).alias("_id"), F.col(target).alias("_label"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null")
    sizes = texts.select("_id", (F.length("_text") > MOST_SAMPLE_CHARS).alias("_long"))
    known = known.join(sizes, "_id").groupBy("_id", "_label").agg(F.max("_long").alias("_long"))
    drawn = None
    for value in (0, 1):
        one = known.where(F.col("_label") == value).orderBy("_long", F.xxhash64("_id"), "_id").limit(per_class).drop("_long")
        drawn = one if drawn is None else drawn.unionByName(one)
    rows = texts.join(F.broadcast(drawn), "_id").select("_id", first_lines(F.col("_text")).alias("_text"), "_label").collect()
    rows.sort(key=lambda r: (r["_id"], r["_label"], r["_text"]))
    return [r["_text"] for r in rows], np.array([r["_label"] for r in rows], np.float64)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None,
                 ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    weights = np.ones(len(x)) if weights is None else weights
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + ridge * w
        hessian = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(hessian, gradient)
    return w


def logistic(features: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ w[:-1] + w[-1], -30, 30)))


def with_scores(docs: DataFrame, score: Callable[[list[str]], np.ndarray], carry: list[str] | None = None,
                text_col: str = "text", name: str = "score") -> DataFrame:
    """The ``carry`` columns of ``docs`` (all, if None) and a score of every whole text (null: empty)."""
    carry = docs.columns if carry is None else carry
    schema = T.StructType([docs.schema[c] for c in carry] + [T.StructField(name, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(chunk) for chunk in text_chunks(batch.column(text_col).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in carry], pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())],
                names=[*carry, name])

    limit_batches(docs.sparkSession)
    return docs.select(*dict.fromkeys([*carry, text_col])).mapInArrow(apply, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def judged(scores: DataFrame, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on)."""
    return scores.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
