"""Player-game graph reports: co-play pairs, game communities and similar players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.sources.parquet import stored


def player_games(sessions: DataFrame) -> DataFrame:
    """Distinct (PlayerID, GameID) pairs with non-NULL GameID."""
    return sessions.filter(F.col("GameID").isNotNull()).select("PlayerID", "GameID").distinct()


def game_coplay_pairs(sessions: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of games (GameID_a < GameID_b) sharing at least ``min_shared`` players.

    Co-occurrence counting joins the distinct (player, game) pairs with
    themselves on PlayerID; the pair counts are partially aggregated before
    their shuffle.  Work per player grows with the square of that player's
    distinct games, which stays small because players return to a few games.
    """
    pg = player_games(sessions)
    a = pg.select("PlayerID", F.col("GameID").alias("GameID_a"))
    b = pg.select("PlayerID", F.col("GameID").alias("GameID_b"))
    pairs = a.join(b, "PlayerID").filter(F.col("GameID_a") < F.col("GameID_b"))
    return pairs.groupBy("GameID_a", "GameID_b").agg(
        F.count(F.lit(1)).alias("shared_players")).filter(F.col("shared_players") >= min_shared)


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    In each round a vertex takes the smallest label among itself and its
    neighbours, then that label's own label, so labels travel ever further and
    long chains need few rounds.  The loop ends when no label changes.  Edges
    and each round's labels are written to the shared folder.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = vertices.select(F.col("id"), F.col("id").alias("label")).transform(stored, "labels")
    changed = 1
    while changed:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label")
        nearest = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("near"))
        beyond = labels.select(F.col("id").alias("near"), F.col("label").alias("beyond"))
        updated = nearest.join(beyond, "near", "left").select(
            "id", F.least("near", "beyond").alias("label")).transform(stored, "labels")
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "id").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = updated
    return labels


def game_coplay_components(sessions: DataFrame, min_shared: int = 20) -> DataFrame:
    """Group games into communities linked by at least ``min_shared`` shared players."""
    edges = game_coplay_pairs(sessions, min_shared).select(
        F.col("GameID_a").alias("src"), F.col("GameID_b").alias("dst"))
    games = sessions.filter(F.col("GameID").isNotNull()).select(F.col("GameID").alias("id")).distinct()
    labels = connected_components(edges, games)
    return labels.select(F.col("id").alias("GameID"), F.col("label").alias("component_id"))


def player_similarity_minhash(sessions: DataFrame, min_games: int = 5, bands: int = 20,
                              rows_per_band: int = 8, min_jaccard: float = 0.75,
                              seed: int = 17) -> DataFrame:
    """Pairs of players with nearly the same set of games (Jaccard similarity).

    MinHash signatures (``bands * rows_per_band`` hash minima per player) are
    built with one partial aggregation.  Locality-sensitive banding makes
    players that agree on a whole band candidates; each candidate pair's
    exact Jaccard similarity is then computed from the game sets, and pairs
    at or above ``min_jaccard`` are returned with it as ``jaccard_est``.
    With 20 bands of 8 rows a pair at similarity 0.9 becomes a candidate
    with probability above 0.9999.
    """
    pg = player_games(sessions)
    sizes = pg.groupBy("PlayerID").agg(F.count(F.lit(1)).alias("_size")).filter(
        F.col("_size") >= min_games)
    eligible = pg.join(sizes, "PlayerID", "left_semi")
    n = bands * rows_per_band
    sig = eligible.groupBy("PlayerID").agg(*[
        F.min(F.xxhash64(F.lit(seed), F.lit(i), "GameID")).alias(f"_h{i}") for i in range(n)])
    band_rows = sig.select("PlayerID", F.explode(F.array(*[
        F.struct(F.lit(bnd).alias("band"), F.xxhash64(*[F.col(f"_h{bnd * rows_per_band + r}")
                                                        for r in range(rows_per_band)]).alias("key"))
        for bnd in range(bands)])).alias("_b")).select("PlayerID", "_b.band", "_b.key")
    left = band_rows.select(F.col("PlayerID").alias("PlayerID_a"), "band", "key")
    right = band_rows.select(F.col("PlayerID").alias("PlayerID_b"), "band", "key")
    candidates = left.join(right, ["band", "key"]).filter(
        F.col("PlayerID_a") < F.col("PlayerID_b")).select("PlayerID_a", "PlayerID_b").distinct()
    ga = eligible.select(F.col("PlayerID").alias("PlayerID_a"), "GameID")
    gb = eligible.select(F.col("PlayerID").alias("PlayerID_b"), "GameID")
    shared = candidates.join(ga, "PlayerID_a").join(gb, ["PlayerID_b", "GameID"]).groupBy(
        "PlayerID_a", "PlayerID_b").agg(F.count(F.lit(1)).alias("_shared"))
    sa = sizes.select(F.col("PlayerID").alias("PlayerID_a"), F.col("_size").alias("_na"))
    sb = sizes.select(F.col("PlayerID").alias("PlayerID_b"), F.col("_size").alias("_nb"))
    scored = shared.join(sa, "PlayerID_a").join(sb, "PlayerID_b").withColumn(
        "jaccard_est", F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared")))
    return scored.filter(F.col("jaccard_est") >= min_jaccard).select(
        "PlayerID_a", "PlayerID_b", "jaccard_est")
