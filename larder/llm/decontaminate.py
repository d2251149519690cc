"""Benchmark decontamination: find and remove benchmark passages in a corpus.

Texts are reduced to lower-case words. A benchmark item gives one window for
every ``window_words`` consecutive words; a shorter item is one window. The
distinct windows form a hash table that is broadcast when it is small, and
every window of the corpus is looked up in it by its full text, so a hit needs
no further check. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import free_name, lower_ascii, text_digest
from larder.session import ensure_checkpoint_dir

#: A run of characters between words, after lower-casing: all ASCII but digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before lower-casing.
BETWEEN_RAW_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Distinct benchmark windows up to which they are broadcast (some 100 bytes each); beyond, they are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The lower-case words of ``text``; none for NULL."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def windows_of(texts: DataFrame, words: str, length: int) -> DataFrame:
    """One row for every ``length`` consecutive words, with ``start`` (from 0) and ``gram`` for ``words``."""
    others = [name for name in texts.columns if name != words]
    # Shifted copies of the word list side by side: the last rows lack words and are dropped.
    shifted = F.arrays_zip(
        *[F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}") for i in range(length)]
    )
    rows = texts.where(F.size(words) >= length).select(*others, F.posexplode(shifted).alias("start", "window"))
    parts = [F.col("window").getField(f"w{i}") for i in range(length)]
    return rows.where(parts[-1].isNotNull()).select(*others, "start", F.concat_ws(" ", *parts).alias("gram"))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """(length, gram, items): each distinct window with the ids of the items that hold it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    lengths = [
        windows_of(
            items if length == window_words else items.where(F.size("words") == length), "words", length
        ).withColumn("length", F.lit(length))
        for length in range(1, window_words + 1)
    ]
    return reduce(DataFrame.unionByName, lengths).groupBy("length", "gram").agg(F.collect_set("item").alias("items"))


def contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """(id, digest, spans, n_hit, items) of every document that holds a benchmark window.

    ``spans`` are the maximal runs of hit words as (start, end), end
    exclusive; ``n_hit`` is their total length and ``items`` the sorted ids of
    the items found. NULL and wordless texts hold nothing, on either side; an
    item with a NULL id marks words, but is not listed. Rows with the same id
    and text appear once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grams = benchmark_windows(benchmark, item_col, item_text_col, window_words).checkpoint()
    lengths = [row.length for row in grams.select("length").distinct().collect()]  # at most window_words numbers
    if grams.count() <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    texts = docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), words_of(F.col(text_col)).alias("words")
    )
    found = [
        windows_of(texts, "words", length).join(grams.where(F.col("length") == length), "gram")
        for length in sorted(lengths) or [window_words]
    ]
    hit = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    per_doc = (
        reduce(DataFrame.unionByName, found)
        .groupBy("id", "digest")
        .agg(F.sort_array(F.collect_set(hit)).alias("hits"), F.collect_set("items").alias("items"))
    )
    # Windows by start: each either prolongs the last span or begins a new one.
    spans = F.aggregate(
        F.slice("hits", 2, F.size("hits")),
        F.slice("hits", 1, 1),
        lambda spans, hit: F.when(
            hit["start"] <= F.element_at(spans, -1)["end"],
            F.concat(
                F.slice(spans, 1, F.size(spans) - 1),
                F.array(
                    F.struct(
                        F.element_at(spans, -1)["start"].alias("start"),
                        F.greatest(F.element_at(spans, -1)["end"], hit["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(spans, F.array(hit))),
    )
    return per_doc.select("id", "digest", spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).select(
        "id",
        "digest",
        "spans",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_hit"),
        "items",
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, n_words, n_hit, items) of every row of ``docs``, clean ones included; see :func:`contaminated_spans`."""
    spans = contaminated_spans(docs, benchmark, id_col, text_col, **options)
    counted = docs.select(
        F.struct(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")).alias("row_key"),
        F.size(words_of(F.col(text_col))).cast("long").alias("n_words"),
    )
    hits = spans.select(F.struct("id", "digest").alias("row_key"), "n_hit", "items")
    return counted.join(hits, "row_key", "left").select(
        F.col("row_key.id").alias("id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """``docs`` without benchmark passages; all columns are kept.

    ``remove="documents"`` drops every document that holds a benchmark
    window. ``remove="spans"`` keeps it and cuts the hit words, each with the
    characters before it. Documents without a hit are never changed.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    key, spans_name = free_name(docs, "row_key"), free_name(docs, "hit_spans")
    spans = contaminated_spans(docs, benchmark, id_col, text_col, **options).select(
        F.struct("id", "digest").alias(key), F.col("spans").alias(spans_name)
    )
    marked = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    if remove == "documents":
        return marked.join(spans, key, "left_anti").select(*docs.columns)
    text, spans_col = F.col(text_col), F.col(spans_name)
    n_words = F.size(F.regexp_extract_all(text, F.lit(RAW_WORD), F.lit(0)))
    # Each word with what stands before it; what follows the last word ends the text.
    pieces = F.regexp_extract_all(text, F.lit(f"(?:{BETWEEN_RAW_WORDS})?{RAW_WORD}"), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans_col, lambda span: span["end"]))
    ends = F.concat(F.transform(spans_col, lambda span: span["start"]), F.array(n_words))
    kept = F.zip_with(starts, ends, lambda start, end: F.array_join(F.slice(pieces, start + 1, end - start), ""))
    tail = F.regexp_extract(text, f"(?:{BETWEEN_RAW_WORDS})?$", 0)
    cleaned = F.when(spans_col.isNull(), text).otherwise(F.concat(F.array_join(kept, ""), tail))
    return marked.join(spans, key, "left").select(
        *[cleaned.alias(name) if name == text_col else F.col(name) for name in docs.columns]
    )
