"""Item-to-item cosine similarity over co-ratings.

Two items are co-rated when one user rated both.  For every such pair (``item_a < item_b``)
the score is ``Σxy / (√Σx² · √Σy²)`` over the pair's co-ratings only, with no centring, and
the strength is the number of co-ratings.  Repeated rating rows multiply pairs.

Scale design
------------
* Exact repeats are collapsed first into ``(user_id, item_id, rating, m)``: a hot group of
  copies becomes one row with a multiplicity, and sums are weighted by ``m_a · m_b``.  The
  ratings are whole or half stars, so the weighted sums are exact in double precision and the
  score does not depend on the order of summation.
* The self-join on ``user_id`` is **blocked**: a user with ``n`` > ``block_rows`` rating rows
  is cut into ``ceil(n / block_rows)`` hash blocks of its collapsed rows, and each
  (block, block) cell becomes its own join key.  A user holding a third of all rows therefore
  spreads over many tasks instead of one, while ordinary users (one block) pay nothing extra.
* A large join runs in tasks of at most some ``PAIRS_PER_TASK`` pairs.  Spark sizes tasks by the bytes they
  read, but a few megabytes of ratings make very many pairs, which all ask for memory at once.
* The pair aggregate is four ``sum``s, so Spark combines map-side before the shuffle.
* Pair rows with a large multiplicity are re-expanded in chunks spread over the cluster.
* Looking up one item narrows one join side to that item first; the filter reaches the
  Parquet scan and only the co-raters' rows are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.copies import DEFAULT_CHUNK_ROWS, expand_copies

DEFAULT_BLOCK_ROWS = 2048
MAX_BROADCAST_USERS = 100_000
PAIRS_PER_TASK = 8_000_000
LEAST_TASK_RATINGS = 20_000


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Non-null ratings collapsed to ``(user_id, item_id, rating, m)``, ``m`` = copies."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id", "rating")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def user_sizes(ratings: DataFrame) -> DataFrame:
    """``(user_id, n)``: how many non-null ratings a user has, copies included."""
    return ratings.filter(F.col("rating").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def _with_blocks(rows: DataFrame, sizes: DataFrame, block_rows: int) -> DataFrame:
    """Attach ``nblocks`` (per user) and ``block`` (per row) to collapsed rating rows.

    A user's raw row count in ``sizes`` bounds its number of collapsed rows, so it sizes the blocks.
    Only users with more than one block are looked up; up to ``MAX_BROADCAST_USERS`` of them are
    broadcast, so the rows are not shuffled for it.
    """
    heavy = sizes.filter(F.col("n") > block_rows)
    found = heavy.limit(MAX_BROADCAST_USERS + 1).collect()
    if len(found) <= MAX_BROADCAST_USERS:
        heavy = F.broadcast(rows.sparkSession.createDataFrame(found, heavy.schema))
    nblocks = F.coalesce(F.ceil(F.col("n") / F.lit(block_rows)), F.lit(1)).cast("int")
    return (
        rows.join(heavy, "user_id", "left")
        .withColumn("nblocks", nblocks)
        .withColumn("block", F.pmod(F.xxhash64("item_id", "rating"), F.col("nblocks")).cast("int"))
        .drop("n")
    )


def pair_tasks(ratings: DataFrame, sizes: DataFrame | None = None) -> int:
    """In how many tasks to pair the ``ratings`` of each user with each other, by the number of pairs.

    Copies of a rating row count as if they made pairs, so a task also has ``LEAST_TASK_RATINGS`` rows at least.
    ``sizes`` are the :func:`user_sizes` of the ratings, if they are known.
    """
    n = F.col("n").cast("double")
    n, pairs = (user_sizes(ratings) if sizes is None else sizes).agg(F.sum(n), F.sum(n * n / 2)).first()
    return int(min((n or 0) // LEAST_TASK_RATINGS, (pairs or 0) // PAIRS_PER_TASK)) + 1


def _blocks_and_tasks(ratings: DataFrame, rows: DataFrame, sizes: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """``rows`` with their blocks and the :func:`pair_tasks` of the ``ratings``, for one pass over what ``sizes`` reads."""
    sizes = sizes.persist()
    try:
        tasks = pair_tasks(ratings, sizes)
        return _with_blocks(rows, sizes, block_rows), tasks
    finally:
        sizes.unpersist()


def _join_cells(left: DataFrame, right: DataFrame, cell: list[str], tasks: int) -> DataFrame:
    """``left`` and ``right`` joined on ``cell``, in tasks of Spark's choice unless a core would get too many pairs at once."""
    spark = left.sparkSession
    if tasks > spark.sparkContext.defaultParallelism:
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        left, right = left.repartition(tasks, *cell), right.repartition(tasks, *cell)
    return left.join(right, cell)


def _all_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1))


def weighted_pairs(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Co-rating pairs with multiplicity:
    ``(user_id, item_a, item_b, rating_a, rating_b, m)``, ``m = m_a · m_b``, item_a < item_b.
    """
    rows, tasks = _blocks_and_tasks(ratings, rated_rows(ratings), user_sizes(ratings), block_rows)
    left = rows.select(
        "user_id",
        F.col("block").alias("cell_a"),
        _all_blocks().alias("cell_b"),
        F.col("item_id").alias("item_a"),
        F.col("rating").alias("rating_a"),
        F.col("m").alias("m_a"),
    )
    right = rows.select(
        "user_id",
        _all_blocks().alias("cell_a"),
        F.col("block").alias("cell_b"),
        F.col("item_id").alias("item_b"),
        F.col("rating").alias("rating_b"),
        F.col("m").alias("m_b"),
    )
    joined = _join_cells(left, right, ["user_id", "cell_a", "cell_b"], tasks).where(F.col("item_a") < F.col("item_b"))
    return joined.select(
        "user_id", "item_a", "item_b", "rating_a", "rating_b",
        (F.col("m_a") * F.col("m_b")).alias("m"),
    )


def co_rating_pairs(
    ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Every pair of two rows of one user with ``item_a < item_b``, repeats multiplying.

    Columns: ``user_id, item_a, item_b, rating_a, rating_b``.  The copies of a weighted pair
    are generated where the pair was found; only pairs with more than ``chunk_rows`` copies are
    cut into chunks and spread before expanding.
    """
    # A pair's multiplicity is at most the square of the largest copy count of one rating row,
    # a single number from a partial aggregate; when that is below a chunk the pairs are
    # expanded in place and computed once.
    most_copies = rated_rows(ratings).agg(F.max("m")).first()[0] or 1
    pairs = weighted_pairs(ratings, block_rows)
    return expand_copies(pairs, "m", "_copy", chunk_rows, max_count=most_copies * most_copies).drop("_copy")


def _cosine(sxy: Column, sxx: Column, syy: Column) -> Column:
    denominator = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(denominator == 0, F.lit(0.0)).otherwise(sxy / denominator)


def _score_sums(pairs: DataFrame, x: str, y: str) -> list[Column]:
    m = F.col("m").cast("double")
    return [
        F.sum(m * F.col(x) * F.col(y)).alias("sxy"),
        F.sum(m * F.col(x) * F.col(x)).alias("sxx"),
        F.sum(m * F.col(y) * F.col(y)).alias("syy"),
        F.sum("m").alias("strength"),
    ]


def item_similarities(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(item_a, item_b, score, strength)`` for every co-rated item pair."""
    pairs = weighted_pairs(ratings, block_rows)
    sums = pairs.groupBy("item_a", "item_b").agg(*_score_sums(pairs, "rating_a", "rating_b"))
    return sums.select(
        "item_a", "item_b",
        _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
        F.col("strength").cast("long").alias("strength"),
    )


SUMS = ["sxy", "sxx", "syy", "strength"]


def similarity_sums(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """:func:`item_similarities` plus the sums behind each score, which later ratings can be added to."""
    pairs = weighted_pairs(ratings, block_rows)
    sums = pairs.groupBy("item_a", "item_b").agg(*_score_sums(pairs, "rating_a", "rating_b"))
    return sums.withColumn("score", _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")))


def added_pairs(old: DataFrame, new: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows of :func:`weighted_pairs` over ``old`` and ``new`` ratings together that use a new one.

    Only users with new ratings are looked at, and two old ratings never meet.
    """
    rated, columns = new.filter(F.col("rating").isNotNull()), ["user_id", "item_id", "rating"]
    earlier = old.select(columns).join(rated.select("user_id").distinct(), "user_id", "left_semi")
    ratings = earlier.withColumn("fresh", F.lit(False)).unionByName(rated.select(columns).withColumn("fresh", F.lit(True)))
    # The sizes and both sides of the join read these rows; without the checkpoint each would scan and join all old ratings.
    counted = ratings.filter(F.col("rating").isNotNull()).groupBy(*columns, "fresh").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    sizes = counted.groupBy("user_id").agg(F.sum("m").alias("n"))
    rows, tasks = _blocks_and_tasks(ratings, counted, sizes, block_rows)
    left = rows.filter("fresh").select(
        "user_id", F.col("block").alias("cell_x"), _all_blocks().alias("cell_y"),
        F.struct(F.col("item_id").alias("item"), "rating").alias("x"), F.col("m").alias("m_x"))
    right = rows.select(
        "user_id", _all_blocks().alias("cell_x"), F.col("block").alias("cell_y"),
        F.struct(F.col("item_id").alias("item"), "rating").alias("y"), F.col("m").alias("m_y"), "fresh")
    # Two new ratings meet twice, once from either side; one of the two is kept.
    once = (F.col("x.item") < F.col("y.item")) | ((F.col("x.item") > F.col("y.item")) & ~F.col("fresh"))
    a, b = F.least("x", "y"), F.greatest("x", "y")
    return _join_cells(left, right, ["user_id", "cell_x", "cell_y"], tasks).where(once).select(
        "user_id", a["item"].alias("item_a"), b["item"].alias("item_b"), a["rating"].alias("rating_a"),
        b["rating"].alias("rating_b"), (F.col("m_x") * F.col("m_y")).alias("m"))


def updated_similarities(saved: DataFrame, old: DataFrame, new: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """:func:`similarity_sums` of ``old`` and ``new`` ratings together, from ``saved``, those of the old ones.

    ``old_score`` and ``old_strength`` are what an item pair had before: null and 0 for a new one, and
    both null where no new rating touches the pair.  The sums of whole and half stars are exact, so
    ratings added in several runs give the same scores as all at once.
    """
    pairs = added_pairs(old, new, block_rows)
    added = pairs.groupBy("item_a", "item_b").agg(*_score_sums(pairs, "rating_a", "rating_b"))
    earlier = saved.select("item_a", "item_b", *SUMS, F.struct("score", "strength").alias("before"), F.lit(False).alias("fresh"))
    both = earlier.unionByName(added.withColumn("fresh", F.lit(True)), allowMissingColumns=True)
    # Ranges of item pairs serve the sums here and a sort by item pair later, so the matrix is shuffled once.  Sums
    # beside a struct go over sorted rows, which takes less memory than a hash table of all pairs.
    touched = F.max("fresh")
    return both.repartitionByRange("item_a", "item_b").groupBy("item_a", "item_b").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.when(touched, F.max("before")).alias("before"), touched.alias("touched"),
    ).select(
        "item_a", "item_b", *SUMS, F.col("before.score").alias("old_score"),
        F.when(F.col("touched"), F.coalesce("before.strength", F.lit(0))).cast("long").alias("old_strength"),
        _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
    )


def item_neighbours(ratings: DataFrame, item_id: int) -> DataFrame:
    """``(item_id, score, strength)`` for every item co-rated with ``item_id``.

    Equal to the rows of :func:`item_similarities` that contain ``item_id``: the score is
    symmetric in the two items, so orientation does not matter.  One side of the join is the
    item's own ratings, collapsed to multiplicities, whose filter reaches the scan.  The other
    side is every other rating row as it is: copies there add pairs linearly, so collapsing
    them would only cost a shuffle of the whole table.  The join on ``user_id`` is linear in
    each co-rater's history; adaptive execution broadcasts the item side when it is small and
    otherwise splits a hot user's partition.
    """
    target = rated_rows(ratings.filter(F.col("item_id") == F.lit(item_id))).select(
        "user_id", F.col("rating").alias("x"), F.col("m").alias("m_x")
    )
    others = ratings.filter(F.col("rating").isNotNull() & (F.col("item_id") != F.lit(item_id))).select(
        "user_id", "item_id", F.col("rating").alias("y"), F.lit(1).cast("long").alias("m_y")
    )
    pairs = target.join(others, "user_id").withColumn("m", F.col("m_x") * F.col("m_y"))
    sums = pairs.groupBy("item_id").agg(*_score_sums(pairs, "x", "y"))
    return sums.select(
        "item_id",
        _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
        F.col("strength").cast("long").alias("strength"),
    )


def _qualifies(min_score: float, min_strength: int) -> Column:
    return (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))


def similar_items(
    ratings: DataFrame,
    titles: DataFrame,
    item_id: int,
    min_score: float = 0.97,
    min_strength: int = 50,
    k: int = 10,
) -> DataFrame:
    """The ``k`` items most similar to ``item_id``: both thresholds strict, ordered by score
    then strength (both descending) then item id.  Columns:
    ``rank, item_id, title, score, strength``.

    The limit is the feature (a top-k report), computed as a distributed top-k; titles are
    attached to the ``k`` survivors only.
    """
    top = (
        item_neighbours(ratings, item_id)
        .filter(_qualifies(min_score, min_strength))
        .orderBy(F.desc("score"), F.desc("strength"), F.asc("item_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("score"), F.desc("strength"), F.asc("item_id"))
    return (
        top.join(titles, "item_id", "left")
        .select(
            F.row_number().over(order).cast("int").alias("rank"),
            "item_id", "title", "score", "strength",
        )
    )


def similar_items_table(
    similarities: DataFrame,
    min_score: float = 0.97,
    min_strength: int = 50,
    k: int = 10,
) -> DataFrame:
    """For every item, its top ``k`` qualifying neighbours by the :func:`similar_items` rules.

    Each qualifying pair serves both of its items.  The ranking is a per-item
    ``row_number`` cut at ``k``; Spark applies the cut map-side before the shuffle, so a hot
    item never ships more than ``k`` candidates per task.
    Columns: ``item_id, rank, similar_item_id, score, strength``.
    """
    qualifying = similarities.filter(_qualifies(min_score, min_strength))
    both = qualifying.select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id"), "score", "strength"
    ).unionByName(
        qualifying.select(
            F.col("item_b").alias("item_id"), F.col("item_a").alias("similar_item_id"), "score", "strength"
        )
    )
    order = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.desc("strength"), F.asc("similar_item_id")
    )
    return (
        both.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", "similar_item_id", "score", "strength")
    )


def similar_items_for_user(
    ratings: DataFrame,
    titles: DataFrame,
    user_id: int,
    min_rating: float = 4.0,
    min_score: float = 0.97,
    min_strength: int = 50,
    k: int = 10,
) -> DataFrame:
    """Items to suggest to ``user_id`` from item similarity: the qualifying neighbours (both
    thresholds strict, as in :func:`similar_items`) of the items the user rated at least
    ``min_rating``, minus every item the user has rated.  A candidate's ``score`` is its best
    similarity to any of those items and ``seeds`` how many of them it is similar to; the
    first ``k`` by score, seeds (both descending) and item id, with titles.
    Columns: ``rank, item_id, title, score, seeds``.

    The seed items' ratings are joined to every other rating by user, as in
    :func:`item_neighbours`, so only pairs that contain a seed are ever formed.
    """
    mine = ratings.filter(F.col("user_id") == F.lit(user_id))
    seeds = mine.filter(F.col("rating") >= F.lit(min_rating)).select(F.col("item_id").alias("seed")).distinct()
    # One user's items are few; without the broadcast all ratings would be shuffled by item, a blockbuster's to one task.
    seed_rows = rated_rows(ratings.join(F.broadcast(seeds), ratings["item_id"] == seeds["seed"], "left_semi")).select(
        "user_id", F.col("item_id").alias("seed"), F.col("rating").alias("x"), F.col("m").alias("m_x")
    )
    others = ratings.filter(F.col("rating").isNotNull()).select(
        "user_id", "item_id", F.col("rating").alias("y"), F.lit(1).cast("long").alias("m_y")
    )
    pairs = (
        seed_rows.join(others, "user_id")
        .where(F.col("item_id") != F.col("seed"))
        .withColumn("m", F.col("m_x") * F.col("m_y"))
    )
    sums = pairs.groupBy("seed", "item_id").agg(*_score_sums(pairs, "x", "y"))
    neighbours = sums.select(
        "item_id",
        _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
        F.col("strength").cast("long").alias("strength"),
    ).filter(_qualifies(min_score, min_strength))
    unrated = neighbours.join(F.broadcast(mine.select("item_id").distinct()), "item_id", "left_anti")
    candidates = unrated.groupBy("item_id").agg(
        F.max("score").alias("score"), F.count(F.lit(1)).alias("seeds")
    )
    order = [F.desc("score"), F.desc("seeds"), F.asc("item_id")]
    top = candidates.orderBy(*order).limit(k)
    return top.join(titles, "item_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_id", "title", "score", "seeds",
    )
