"""The song genre hierarchy as a check: inferring a genre from a subgenre, and testing pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import fold, is_blank


def genre_sets(songs: DataFrame) -> dict[str, DataFrame]:
    """Stored genres, subgenres and (genre, subgenre) pairs, stripped and lower-cased."""
    g = songs.select(fold("playlist_genre").alias("g"), fold("playlist_subgenre").alias("s"))
    return {
        "genres": g.where(F.col("g").isNotNull()).select("g").distinct(),
        "subgenres": g.where(F.col("s").isNotNull()).select("s").distinct(),
        "pairs": g.where(F.col("g").isNotNull() & F.col("s").isNotNull()).distinct(),
    }


def parent_of_subgenre(songs: DataFrame) -> DataFrame:
    """(s, parent): the lower-cased genre of the lowest-id song with that subgenre and a genre.

    ``min`` over an (id, genre) struct is a partial aggregation, so a common
    subgenre is combined map-side.
    """
    return (
        songs.where(F.col("playlist_genre").isNotNull() & F.col("playlist_subgenre").isNotNull())
        .groupBy(fold("playlist_subgenre").alias("s"))
        .agg(F.min(F.struct(F.col("id"), F.lower("playlist_genre").alias("g"))).alias("_p"))
        .select("s", F.col("_p.g").alias("parent"))
    )


def infer_genre(requests: DataFrame, songs: DataFrame, genre: Column, subgenre: Column, out: str = "genre") -> DataFrame:
    """Attach ``out``: the given genre stripped and lower-cased, or, when it is blank and a
    subgenre is given, the parent of that subgenre among stored songs (NULL if none)."""
    parents = parent_of_subgenre(songs).select(F.col("s").alias("_s"), F.col("parent").alias("_parent"))
    keyed = requests.withColumn("_s", fold(subgenre)).withColumn("_gblank", is_blank(genre)).withColumn("_g", fold(genre))
    joined = keyed.join(parents, "_s", "left")
    value = F.when(F.col("_gblank") & subgenre.isNotNull(), F.col("_parent")).otherwise(F.col("_g"))
    return joined.withColumn(out, value).drop("_s", "_gblank", "_g", "_parent")


def check_pairs(requests: DataFrame, songs: DataFrame, genre: Column, subgenre: Column) -> DataFrame:
    """Attach ``hier_ok`` and ``hier_reason`` (unknown_genre, unknown_subgenre, unknown_pair).

    Neither given passes; a lone genre or subgenre must exist; both must
    exist together as a stored pair.
    """
    sets = genre_sets(songs)
    r = requests.withColumn("_hg", F.when(~is_blank(genre), fold(genre))).withColumn(
        "_hs", F.when(~is_blank(subgenre), fold(subgenre))
    )
    gk = sets["genres"].select(F.col("g").alias("_hg"), F.lit(True).alias("_g_known"))
    sk = sets["subgenres"].select(F.col("s").alias("_hs"), F.lit(True).alias("_s_known"))
    pk = sets["pairs"].select(F.col("g").alias("_hg"), F.col("s").alias("_hs"), F.lit(True).alias("_p_known"))
    r = r.join(gk, "_hg", "left").join(sk, "_hs", "left").join(pk, ["_hg", "_hs"], "left")
    g_in, s_in = F.col("_hg").isNotNull(), F.col("_hs").isNotNull()
    reason = (
        F.when(g_in & ~s_in & F.col("_g_known").isNull(), F.lit("unknown_genre"))
        .when(~g_in & s_in & F.col("_s_known").isNull(), F.lit("unknown_subgenre"))
        .when(g_in & s_in & F.col("_p_known").isNull(), F.lit("unknown_pair"))
    )
    return r.withColumn("hier_reason", reason).withColumn("hier_ok", reason.isNull()).drop(
        "_hg", "_hs", "_g_known", "_s_known", "_p_known"
    )


def check_patch_hierarchy(patches: DataFrame, songs: DataFrame) -> DataFrame:
    """Check song patches' genre and subgenre against the target's old values.

    ``patches`` carries ``song`` (the payload) and the target's ``old_genre``
    and ``old_subgenre``. Attaches ``hier_ok``, ``hier_reason`` and the
    values to store, ``new_genre`` and ``new_subgenre`` (lower-cased).
    Neither given: nothing to check. Genre only, no old subgenre: the genre
    must exist. Both given: the pair must exist. Genre only with an old
    subgenre: (new genre, old subgenre) must exist. Subgenre only: it must
    exist, and its parent fills a missing old genre or must equal it.
    """
    sets = genre_sets(songs)
    parents = parent_of_subgenre(songs)
    ng = F.when(~is_blank("song.playlist_genre"), fold("song.playlist_genre"))
    ns = F.when(~is_blank("song.playlist_subgenre"), fold("song.playlist_subgenre"))
    r = patches.withColumn("_ng", ng).withColumn("_ns", ns).withColumn(
        "_os", F.when(~is_blank("old_subgenre"), fold("old_subgenre"))
    ).withColumn("_og", F.when(~is_blank("old_genre"), fold("old_genre")))
    # The pair to test: (new genre, new subgenre) or (new genre, old subgenre).
    r = r.withColumn("_pg", F.col("_ng")).withColumn("_ps", F.coalesce("_ns", "_os"))
    gk = sets["genres"].select(F.col("g").alias("_ng"), F.lit(True).alias("_g_known"))
    sk = sets["subgenres"].select(F.col("s").alias("_ns"), F.lit(True).alias("_s_known"))
    pk = sets["pairs"].select(F.col("g").alias("_pg"), F.col("s").alias("_ps"), F.lit(True).alias("_p_known"))
    pa = parents.select(F.col("s").alias("_ns"), F.col("parent").alias("_parent"))
    r = r.join(gk, "_ng", "left").join(sk, "_ns", "left").join(pk, ["_pg", "_ps"], "left").join(pa, "_ns", "left")
    g_in, s_in, os_in = F.col("_ng").isNotNull(), F.col("_ns").isNotNull(), F.col("_os").isNotNull()
    reason = (
        F.when(g_in & ~s_in & ~os_in & F.col("_g_known").isNull(), F.lit("unknown_genre"))
        .when(g_in & s_in & F.col("_p_known").isNull(), F.lit("unknown_pair"))
        .when(g_in & ~s_in & os_in & F.col("_p_known").isNull(), F.lit("unknown_pair"))
        .when(~g_in & s_in & F.col("_s_known").isNull(), F.lit("unknown_subgenre"))
        .when(
            ~g_in & s_in & F.col("_og").isNotNull() & ~F.coalesce(F.col("_og") == fold("_parent"), F.lit(False)),
            F.lit("genre_mismatch"),
        )
    )
    new_genre = F.when(g_in, F.col("_ng")).when(s_in & F.col("_og").isNull(), F.col("_parent"))
    return (
        r.withColumn("hier_reason", reason)
        .withColumn("hier_ok", reason.isNull())
        .withColumn("new_genre", new_genre)
        .withColumn("new_subgenre", F.col("_ns"))
        .drop("_ng", "_ns", "_os", "_og", "_pg", "_ps", "_g_known", "_s_known", "_p_known", "_parent")
    )


def song_patch_checks(requests: DataFrame, songs: DataFrame) -> DataFrame:
    """Song patches with a target: (seq, target_id, ok, reason, genre, subgenre) after the hierarchy check."""
    from vitrine.operators.keys import find_targets

    patches = requests.where((F.col("category") == "songs") & (F.col("action") == "patch") & F.col("song").isNotNull())
    found = find_targets(patches, songs, "songs").where(F.col("target_id").isNotNull())
    old = songs.select(
        F.col("id").alias("target_id"), F.col("playlist_genre").alias("old_genre"),
        F.col("playlist_subgenre").alias("old_subgenre"),
    )
    checked = check_patch_hierarchy(found.join(old, "target_id", "left"), songs)
    return checked.select(
        "seq", "target_id", F.col("hier_ok").alias("ok"), F.col("hier_reason").alias("reason"),
        F.col("new_genre").alias("genre"), F.col("new_subgenre").alias("subgenre"),
    )
