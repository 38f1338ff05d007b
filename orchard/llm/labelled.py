"""Columns and samples of documents that several operators need."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import SPACE


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of every label value, chosen by a hash of ``doc_id``, and the values' row counts.

    Labels must take few values. Classes with fewer rows are kept whole; rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = F.when(F.col(label) == value, draw < per_class / n).otherwise(chosen)
    return rows.where(chosen), counts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int) -> tuple[DataFrame, dict]:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``per_class`` training documents of each class, and the class sizes.

    The sample is drawn from ids and labels alone. It has a bounded number of rows, so it is sent to where the texts
    are, and no other text moves.
    """
    learned = docs.where(training)
    known = learned.select("doc_id").join(labels.where(F.col(label).isin(0, 1)).select("doc_id", label), "doc_id")
    drawn, counts = sample_by_class(known, label, per_class)
    return learned.select("doc_id", "text").join(F.broadcast(drawn.distinct()), "doc_id"), counts


def letters(words: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters and their marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")


def word_list(text: str = "text") -> Column:
    """A text's words in the form of :func:`letters`, as a column expression; empty ones are left out."""
    parts = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE)
    return F.filter(F.transform(parts, lambda w: F.regexp_replace(w, r"[^\p{L}\p{M}]+", "")), lambda w: w != "")


def carried(columns: tuple[str, ...]) -> Column:
    """Columns that pass through an operator unchanged, as one struct, so that their names clash with no result."""
    return (F.struct(*columns) if columns else F.lit(None).cast("string")).alias("carried")
