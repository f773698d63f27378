"""Quality rules: repetition within a text, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.text import WORD_CHAR, let, line_key, lines, word_chars, words

WINDOW = 8


def _repeated_words(items: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text."""

    def covered(keys: Column) -> Column:
        ranked = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(r: Column) -> Column:
            same = F.filter(
                r,
                lambda x, i: F.coalesce(F.get(r, i - 1)["k"] == x["k"], F.lit(False))
                | F.coalesce(F.get(r, i + 1)["k"] == x["k"], F.lit(False)),
            )
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

        return let(let(ranked, starts), total)

    def of_keys(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(keys))

    windows = let(items, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW))))
    return F.when(F.size(items) > WINDOW, let(windows, of_keys)).otherwise(F.lit(0)).cast("long")


#: What tells rows apart that share an id, or have none: host, and hash of the text.
ROW = ["doc_id", "host", "body"]
COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """All that the rules need of each text, in one pass: the COUNTS, and its lines by hash.

    A null text has no words and no lines; a null host is a host of its own.
    body is the hash of the whole text: exact copies are one document, so a line
    that only they share isn't taken for a line that a host puts on many pages.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"), text.alias("text"), words(text).alias("words"))
    full = F.filter(lines(F.col("text")), lambda x: x.rlike(WORD_CHAR))
    keyed = F.transform(lines(F.col("text")), lambda x: F.struct(line_key(x).alias("key"), word_chars(x).alias("chars"), x.rlike(WORD_CHAR).alias("full")))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        "host",
        F.xxhash64("text").alias("body"),
        keyed.alias("lines"),
    )


def frequent_lines(facts: DataFrame, max_documents: int) -> DataFrame:
    """The lines (ROW, at, chars) found in more than max_documents documents of their host with distinct texts."""
    each = facts.select("host", "doc_id", "body", F.posexplode("lines").alias("at", "line")).where("line.full")
    keyed = each.select("host", "doc_id", "body", "at", "line.key", "line.chars")
    above = keyed.groupBy("host", "key").agg(F.count_distinct("body").alias("n")).where(F.col("n") > max_documents).select("host", "key")
    return keyed.join(above, ["host", "key"], "left_semi").select(*ROW, "at", "chars").distinct()


def judge_documents(
    docs: DataFrame,
    max_documents: int = 100,
    min_left: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One verdict for each row of docs.

    base_failed: under 20 words, or over 30 % of the words in repeated
    8-word windows. kept: not base_failed, and at least min_left of the words'
    characters stay once the lines above the host's limit are taken out.
    frequent_at: positions of those lines; host and body: the row's host and the
    hash of its text. A null or empty text fails; texts of any length are read
    whole; rows that share an id, or have none, are judged one by one; a null
    host is a host of its own.
    """
    facts = text_facts(docs, id_col, text_col, host_col).checkpoint()
    gone = frequent_lines(facts, max_documents).groupBy(*[F.col(c).alias(f"gone_{c}") for c in ROW]).agg(F.sum("chars").alias("gone_chars"), F.collect_set("at").alias("frequent_at"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("word_chars") * (1 - min_left) >= F.coalesce("gone_chars", F.lit(0))
    same = F.col("doc_id").eqNullSafe(F.col("gone_doc_id")) & (F.col("host") == F.col("gone_host")) & (F.col("body") == F.col("gone_body"))
    judged = facts.select(*COUNTS, "host", "body").join(gone, same, "left")
    return judged.select(*COUNTS, failed.alias("base_failed"), (~failed & left).alias("kept"), "frequent_at", "host", "body")


def drop_positions(text: Column, positions: Column) -> Column:
    """The text without the lines at these positions (from 0); as it is where positions is null."""

    def cut(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), positions)
        return F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")

    return F.when(positions.isNull(), text).otherwise(let(lines(text), cut))


def apply_rules(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, without the lines above their host's limit; columns as in docs."""
    id_col, text_col, host_col = (options.get(f"{c}_col", name) for c, name in (("id", "doc_id"), ("text", "text"), ("host", "source")))
    kept = judge_documents(docs, **options).where("kept").select(*[F.col(c).alias(f"_{c}") for c in ROW], F.col("frequent_at").alias("_frequent_at")).dropDuplicates([f"_{c}" for c in ROW])
    host, body = F.coalesce(docs[host_col], F.lit("")), F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    joined = docs.join(kept, docs[id_col].eqNullSafe(kept["_doc_id"]) & (host == kept["_host"]) & (body == kept["_body"]))
    return joined.select(*[drop_positions(docs[c], F.col("_frequent_at")).alias(c) if c == text_col else docs[c] for c in docs.columns])
