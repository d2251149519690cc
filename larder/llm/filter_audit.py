"""How a set of document filters interact: what each removes, alone and after the others.

Every document becomes a bit mask of the filters it fails. For each part of the
corpus the documents that each coalition of filters removes are tabulated, and
everything else follows from this table: what a filter removes after others is
the difference of two coalitions, and its fair share of all removals (Shapley
value) is the efficient solution of the kernel-weighted least squares over all
coalitions, solved once in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import exact_digest

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` between ASCII white space; empty for NULL and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE_SPACE, -1))


def first_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest) of the smallest id of every different text; NULL texts equal empty ones."""
    keyed = docs.select(F.col(id_col).alias("id"), exact_digest(F.col(text_col)).alias("digest"))
    return keyed.groupBy("digest").agg(F.min("id").alias("id")).select("id", "digest")


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player the factors that turn the values of all coalitions into its Shapley value.

    Coalitions are bit masks; the empty one is worth nothing. The factors solve
    the normal equations of the least squares fit of an additive game, with the
    Shapley kernel as weights, under the constraint that the shares add up to
    the value of the full coalition.
    """
    full = (1 << players) - 1
    kernel = {
        mask: Fraction(players - 1, comb(players, size) * size * (players - size))
        for mask in range(1, full)
        for size in [mask.bit_count()]
    }
    rows = []
    for i in range(players):
        row = [sum(w for mask, w in kernel.items() if mask >> i & 1 and mask >> j & 1) for j in range(players)]
        values = [kernel.get(mask, Fraction(0)) if mask >> i & 1 else Fraction(0) for mask in range(full + 1)]
        rows.append([Fraction(x) for x in row] + [Fraction(1)] + values)
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(mask == full) for mask in range(full + 1)])
    return [row[players + 1 :] for row in _eliminated(rows)[:players]]


def _eliminated(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination of the leading square part of ``rows``."""
    rows = [list(row) for row in rows]
    for at in range(len(rows)):
        pivot = next(i for i in range(at, len(rows)) if rows[i][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for i, row in enumerate(rows):
            if i != at and row[at]:
                rows[i] = [x - row[at] * y for x, y in zip(row, rows[at])]
    return rows


def failure_mask(failures: list[Column]) -> Column:
    """The failed filters as a bit mask, the first one in the lowest bit."""
    mask = F.lit(0)
    for bit, failed in enumerate(failures):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    return mask


def coalition_removals(judged: DataFrame, filters: int, counted: list[str]) -> DataFrame:
    """Per part, the sum of each ``counted`` column over the documents that each coalition removes.

    ``judged`` holds (part, mask) and the counted columns. It is first summed
    up by mask, inside every task, so no part is gathered anywhere.
    """
    by_mask = judged.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in counted])
    removed = [F.col("mask").bitwiseAND(coalition) != 0 for coalition in range(1 << filters)]
    return by_mask.groupBy("part").agg(
        F.sum(counted[0]).alias("total"),
        *[F.array(*[F.sum(F.when(hit, F.col(name)).otherwise(0)) for hit in removed]).alias(name) for name in counted],
    )


def _steps(names: str) -> str:
    """SQL for an array with a struct for each order of the filters and step in it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for number, own in enumerate(order, 1):
            label = "".join(names[i] for i in order)
            after = before | 1 << own
            values = f"'{label}' AS filter_order, {number} AS step, {own} AS own, {before} AS before, {after} AS after"
            steps.append(f"struct({values})")
            before = after
    return f"array({', '.join(steps)})"


def audit_filters(judged: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of every order in which the filters can be applied.

    ``judged`` has one row per document: ``part`` (string), ``mask`` (its failed
    filters, see :func:`failure_mask`), and ``good`` and ``toxic`` (0 or 1).
    ``names`` has one letter per filter. One row per part, order and step:

    * kept: documents left after this step; removed: those it removes;
    * redundant: documents that fail its filter but were removed earlier;
    * unique_fails: documents that fail its filter and no other;
    * good_lost, toxic_lost: removed documents that are good or toxic;
    * shapley: what its filter removes, summed over all orders.

    The rows number factorial(filters) * filters per part, so this suits up to
    about six filters. A part without failures has rows of zeros, an empty
    table no rows. Repeated rows count as documents of their own.
    """
    count = len(names)
    table = coalition_removals(judged.withColumn("documents", F.lit(1)), count, ["documents", "good", "toxic"])
    orders = factorial(count)
    shares = [[int(factor * orders) for factor in row] for row in shapley_weights(count)]
    share_sql = ", ".join(f"array({', '.join(f'{x}L' for x in row)})" for row in shares)
    full = (1 << count) - 1
    solved = table.withColumn(
        "shapley",
        F.transform(
            F.expr(f"array({share_sql})"),
            lambda row: F.aggregate(
                F.zip_with(row, F.col("documents"), lambda x, y: x * y), F.lit(0).cast("long"), lambda a, x: a + x
            ),
        ),
    )
    spread = solved.select("*", F.inline(F.expr(_steps(names))))
    alone = F.col("after") - F.col("before")

    def gained(name: str) -> Column:
        return F.col(name)[F.col("after")] - F.col(name)[F.col("before")]

    return spread.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("documents")[F.col("after")]).alias("kept"),
        gained("documents").alias("removed"),
        (F.col("documents")[alone] - gained("documents")).alias("redundant"),
        (F.col("documents")[full] - F.col("documents")[F.lit(full) - alone]).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.col("shapley")[F.col("own")].alias("shapley"),
    )


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """(part, mask, good, toxic) of every document under five quality filters, A to E.

    A: fewer than 200 words. B: fewer than half of the words are different.
    C: more than 2 % capital letters (A-Z). D: any of ``#$%&*|``. E: the same
    text as a document with a smaller id, anywhere in the corpus.

    NULL texts count as empty, NULL parts as ''. A document without an id
    counts as later than those with one. A document with several labels is good
    or toxic if any label says so, one without labels is neither.
    """
    text, words = F.coalesce(F.col(text_col), F.lit("")), words_of(F.col(text_col))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    read = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        exact_digest(text).alias("digest"),
        F.char_length(text).alias("size"),
        capitals.alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("marked"),
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("different"),
    )
    failures = [
        F.col("words") < 200,
        100 * F.col("different").cast("long") < 50 * F.col("words").cast("long"),
        100 * F.col("capitals").cast("long") > 2 * F.col("size").cast("long"),
        F.col("marked"),
    ]
    judged = read.select("id", "part", "digest", failure_mask(failures).alias("mask"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    # Joined on id and digest: no key repeats, however many copies a text has.
    firsts = first_ids(docs, id_col, text_col).select(
        F.col("id").alias("first_id"), F.col("digest").alias("first_digest"), F.lit(True).alias("is_first")
    )
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copy_bit = F.when(F.col("is_first"), 0).otherwise(1 << len(failures))
    return (
        judged.join(firsts, is_first, "left")
        .join(known, "id", "left")
        .select(
            "part",
            (F.col("mask") + copy_bit).alias("mask"),
            F.coalesce("good", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"),
        )
    )
