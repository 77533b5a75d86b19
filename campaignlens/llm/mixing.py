"""Mix sources to target weights by repeating or leaving out documents.

Method: entropy balancing. Of all document rates that give every source its target of words and stay within the most
copies, take those nearest to 1 in entropy. Entropy is weighted by words, so that a source keeps its blend of short and
long documents. The dual has one variable a source, the rates are its exponential, and Newton steps solve it for all
sources at once, each on its own row of a distributed table.

Every document's copies are its rate, rounded. Documents above a thousandth of their source (fewer than a thousand of
them) are rounded first, largest first, each making up for the error so far. The words that they take are then fixed, and
the dual is solved again for the others, so their rates make up for what is left over. These are rounded up if their hash
lies below the source's cut and down if not, with the cut where the source's words meet the target. Reruns agree.

Documents are never dealt by source: they are summed where they lie and meet one small row of their source.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import settle

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
NEWTON_STEPS = 60
#: Documents above one part in so many of their source are rounded one by one.
LARGE = 1_000
#: A source's cut is narrowed down by this factor with each of so many passes over the word counts.
CUT_PARTS, CUT_PASSES = 4_096, 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(source, source_size, target): all words shared by weight, no source above ``most`` times its own.

    ``sizes`` holds one row a source. Weights are dealt in order of the source's name, null last, again and again. What a
    source can't take goes to the others by weight until no target is above its bound.
    """
    order = "row_number() OVER (ORDER BY source ASC NULLS LAST) - 1"
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.expr(order) % len(weights) + 1).cast("int"))
    shares = settle(sizes.withColumn("weight", weight).withColumn("bound", most * F.col("source_size")), "sources")
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None  # words for each unit of weight
    while True:
        is_full = F.col("weight") * level >= F.col("bound")
        n, taken, open_weight = shares.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("bound"))), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (taken or 0)) / open_weight
    target = F.least(F.col("weight") * level, F.col("bound").cast("double"))
    return shares.select("source", "source_size", target.alias("target"))


def dual_rate(size: Column, target: Column, most: int) -> Column:
    """exp(x) for the x at which size * exp(x) meets the target, by Newton steps from x = 0; ``most`` where it can't."""
    need = F.least(target / size, F.lit(float(most)))
    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    dual = F.aggregate(steps, F.lit(0.0), lambda x, _: x - 1 + need * F.exp(-x))
    return F.when((size > 0) & (target > 0), F.exp(dual)).otherwise(0.0)


def copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, rate, copies) for every row; ``copies`` is 0 to ``most``.

    A null or empty text has size 0 and one copy: it changes no total. A null source is a source of its own. Rows that are
    alike in id and text get equal copies, unless they are large for their source. Other columns are ignored. An empty
    table gives an empty result.
    """
    text_hash = F.xxhash64(F.col(id_column), F.col(text_column), F.lit("mix"))
    rows = settle(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            (F.shiftrightunsigned(text_hash, 11) / F.lit(2.0**53)).alias("place"),
        ),
        "word-counts",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    # Tables of one row a source are written before they are joined, so that Spark knows how small they are.
    targets = settle(targets.withColumn("rate", dual_rate(F.col("source_size"), F.col("target"), most)), "targets")

    is_large = F.col("size") * LARGE > F.col("source_size")
    large = settle(_round_large(_of_source(rows, targets).where(is_large), most), "large-documents")
    spent = large.groupBy("source").agg(
        F.sum("size").alias("large_size"), F.sum(F.col("size") * F.col("copies")).alias("spent")
    )
    small_size = F.col("source_size") - F.coalesce("large_size", F.lit(0))
    left = F.col("target") - F.coalesce("spent", F.lit(0))
    others = _of_source(targets.drop("rate"), spent, "left").select(
        "source", "source_size", "target", small_size.alias("small_size"), dual_rate(small_size, left, most).alias("rate")
    )
    others = _with_cut(rows, settle(others, "rates"), is_large)

    up = (F.col("place") < F.col("cut")).cast("int")
    n = F.when(F.col("size") == 0, 1).otherwise(F.least(F.lit(most), F.floor("rate") + up)).cast("int")
    small = _of_source(rows, others).where(~is_large).withColumn("copies", n)
    columns = ["id", "size", "source_size", "target", "rate", "copies"]
    return large.select(columns).unionByName(small.select(columns)).withColumnRenamed("id", id_column)


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the columns of their source; null is a source too."""
    sources = sources.withColumnRenamed("source", "of")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _round_large(large: DataFrame, most: int) -> DataFrame:
    """Copies of a source's large documents, largest first: each takes the count that leaves the least error."""
    doc = F.struct(F.col("size"), F.col("place"), F.col("id"))
    lists = large.groupBy("source", "source_size", "target", "rate").agg(
        F.sort_array(F.collect_list(doc), asc=False).alias("docs")
    )

    def step(state: Column, doc: Column) -> Column:
        want = state["error"] + F.col("rate") * doc["size"]
        n = F.least(F.lit(most), F.greatest(F.lit(0), F.round(want / doc["size"]).cast("int")))
        return F.struct((want - n * doc["size"]).alias("error"), F.concat(state["copies"], F.array(n)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("error"), F.array().cast("array<int>").alias("copies"))
    rounded = lists.withColumn("copies", F.aggregate("docs", start, step)["copies"])
    each = rounded.select("source", "source_size", "target", "rate", F.inline(F.arrays_zip("docs", "copies")))
    return each.select("source", "source_size", "target", "rate", "docs.id", "docs.size", "copies")


def _with_cut(rows: DataFrame, sources: DataFrame, is_large: Column) -> DataFrame:
    """The sources with ``cut``: small documents placed below it hold the words that the rate has beyond whole copies.

    Each pass sums the words of equal parts of the range in which the cut lies and goes on with the part that holds it.
    """
    beyond = (F.col("rate") - F.floor("rate")) * F.col("small_size")
    sources = sources.withColumns({"cut": F.lit(0.0), "beyond": beyond})
    for i in range(1, CUT_PASSES + 1):
        width = float(CUT_PARTS) ** -i
        part = F.floor((F.col("place") - F.col("cut")) / width)
        inside = _of_source(rows, sources).where(~is_large & part.between(0, CUT_PARTS - 1))
        sums = inside.groupBy("source", "beyond", part.alias("part")).agg(F.sum("size").alias("words"))
        until = F.expr("sum(words) OVER (PARTITION BY source ORDER BY part)")
        holding = sums.withColumn("until", until).where("until > beyond").groupBy("source")
        found = holding.agg(F.min_by(F.struct("part", "words", "until"), "part").alias("at"))
        rest = F.col("beyond") - (F.col("at.until") - F.col("at.words"))
        # The last part is taken whole if that is nearer. Without a part that holds the cut, all lie below it.
        last = (2 * rest >= F.col("at.words")).cast("int") if i == CUT_PASSES else F.lit(0)
        cut = F.coalesce(F.col("cut") + (F.col("at.part") + last) * width, F.lit(1.0))
        moved = _of_source(sources, found, "left").withColumns({"cut": cut, "beyond": F.coalesce(rest, F.lit(0.0))})
        sources = settle(moved.drop("at"), "cuts")
    return sources.drop("beyond")
