"""Labelled documents for training, in a bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """A fold from 0 that depends on the id alone: crc32 of its decimal text, modulo folds."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, size: int) -> DataFrame:
    """(text, label) of at most size documents that have this label, chosen by a hash of their id.

    docs: doc_id, text; labels: doc_id and what label reads. Only the chosen ids
    and labels are broadcast. Rows with a null label or text are left out.
    """
    chosen = labels.select("doc_id", label.alias("label")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
