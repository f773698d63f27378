"""Line dedup: take out boilerplate, the lines that many sites put on their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.line_rules import drop_positions
from measure_lake.llm.text import WORD_CHAR, line_key, lines
from measure_lake.llm.tidy import checkpointed


def _site_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    each = F.transform(lines(F.col(text_col)), lambda x: F.struct(line_key(x).alias("key"), x.rlike(WORD_CHAR).alias("full")))
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.coalesce(F.col(site_col), F.lit("")).alias("site"), F.col(id_col).alias("line_id"), F.xxhash64(text_col).alias("page"), F.posexplode(each).alias("at", "line"))
        .where("line.full")
        .select("site", "line_id", "page", "at", "line.key")
    )


def spread_lines(keyed: DataFrame, min_sites: int, margin: float = 0.15) -> DataFrame:
    """Keys of the lines found on min_sites distinct sites or more.

    Each line hash gets a HyperLogLog sketch of its sites; Spark merges the
    sketches of all tasks. Where the estimate is within margin of min_sites,
    the sites are counted exactly.
    """
    about = keyed.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites")).where(F.col("sites") >= min_sites * (1 - margin))
    clear = about.where(F.col("sites") > min_sites * (1 + margin)).select("key")
    near = about.where(F.col("sites") <= min_sites * (1 + margin)).select("key")
    exact = keyed.join(near, "key", "left_semi").groupBy("key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return clear.unionByName(exact.select("key"))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """docs without the lines found on min_sites sites or more, and n_removed_lines beside.

    A text found whole on min_sites sites or more is one page that was copied,
    for document dedup to judge: it loses only those of the lines that
    min_sites distinct texts or more share. A null or empty text stays as it
    is; a null site is a site of its own; rows that share an id, or have none,
    each lose their own lines. Texts of any length are read whole. A column
    n_removed_lines of docs is replaced.
    """
    keyed = _site_lines(docs, id_col, text_col, site_col)
    found = checkpointed(keyed.join(spread_lines(keyed, min_sites), "key", "left_semi"))
    copied = found.groupBy("page").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites).select("page", F.lit(True).alias("copied"))
    own = found.groupBy("key").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") < min_sites).select("key", F.lit(True).alias("own"))
    boilerplate = found.join(copied, "page", "left").join(own, "key", "left").where("copied is null or own is null")
    gone = boilerplate.groupBy(F.col("line_id").alias("_line_id"), F.col("page").alias("_page")).agg(F.collect_set("at").alias("_at"))
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["_line_id"]) & (F.xxhash64(docs[text_col]) == gone["_page"]), "left")
    kept = [drop_positions(docs[c], F.col("_at")).alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*kept, F.coalesce(F.array_size("_at"), F.lit(0)).alias("n_removed_lines"))
