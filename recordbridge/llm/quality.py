"""Quality of whole texts, scored by a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordbridge.llm.convnet import ByteConvNet, fit
from recordbridge.llm.text import text_blocks

#: Most labelled texts of each class that the network learns from.
TRAIN_PER_CLASS = 2500
#: Longer texts are left out of the training sample (never out of scoring), which bounds the driver's memory.
TRAIN_CHARS = 20_000


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS, max_chars: int = TRAIN_CHARS) -> ByteConvNet | float:
    """Learn from ``labels (doc_id, label)``, 1 for good and 0 for poor text.

    The sample holds the first ``per_class`` labelled documents of each class in
    hash order, weighted back to the classes' shares among all labels. Rows with a
    null id or label are ignored. When one class has no usable text, the result is
    the share of label 1, or 0.5 without any label.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    counts = dict(known.groupBy("label").count().collect())
    if not counts:
        return 0.5
    chosen = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("doc_id", "label", "text").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.text))
    y = np.array([r.label for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return counts.get(1, 0) / sum(counts.values())
    weights = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum()).astype(np.float32)
    return fit([np.frombuffer(r.text.encode(), np.uint8) for r in rows], y, weights, epochs=12)


def quality_score(text: Column, model: ByteConvNet | float) -> Column:
    """Probability from 0 to 1 that a whole text is good; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = []
        for _, _, data, offsets in text_blocks(column):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found.append(model.score(data[a:b]) if isinstance(model, ByteConvNet) else float(model))
        return pa.array(found, pa.float64())

    return score(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
