"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the raw tables (``plays``, ``tracks``, ``users``,
``lookups``, ``responses``) as Parquet or CSV. Jobs whose product is a written
table (facts, features, the recommender, matches, prompts, exports) write it
under the session's shared checkpoint folder and return the written table read
back. The first job over new data writes the facts, which all others read.
Everything else is lazy: nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import (
    approx,
    artists,
    backtest,
    encoding,
    features,
    lapses,
    matching,
    model,
    pairing,
    prepare,
    quality,
    recommend,
    reports,
    summaries,
)
from tunelens.plans.catalogue import LabelledPlays
from tunelens.plans.play_facts import rebuild_facts, shared_facts, shared_orphans
from tunelens.plans.recommender import TrainedRecommender, shared_recommender
from tunelens.plans.recommender import train_recommender as train
from tunelens.plans.workspace import current_path, ensure_checkpoint_dir, output_path
from tunelens.sources.sinks import write_json_lines, write_table, write_text_per_key
from tunelens.sources.tables import Tables
from tunelens.streaming.merge import FactsTable
from tunelens.streaming.upserts import KeyedUpserts

AS_OF = "2024-02-01"


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _written(df: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Write ``df`` as the current output of ``job`` and return it as written."""
    path = current_path(df.sparkSession, job, data_dir)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for a run that builds up state."""
    ensure_checkpoint_dir(spark)
    return output_path(spark, job, uuid.uuid4().hex[:12])


# Typing and cleaning ---------------------------------------------------------


def typed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plays with shared names and a strictly parsed play time."""
    return prepare.typed_plays(_tables(spark, data_dir).plays)


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with shared names and a strictly parsed sign-up date."""
    return prepare.typed_users(_tables(spark, data_dir).users)


def typed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue line per track."""
    return prepare.typed_tracks(_tables(spark, data_dir).tracks)


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue tracks with a length."""
    return prepare.clean_tracks(_tables(spark, data_dir).tracks)


def tracks_missing_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue tracks without length and the plays they cost."""
    t = _tables(spark, data_dir)
    return prepare.tracks_missing_length(t.tracks, t.plays)


def build_play_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts table and the quarantined plays; return the written facts."""
    return rebuild_facts(spark, data_dir)


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays the facts table drops, with the reason."""
    return shared_orphans(spark, data_dir)


def select_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the listeners named in the request log."""
    return prepare.select_users(shared_facts(spark, data_dir), _tables(spark, data_dir).lookups)


# Quality ---------------------------------------------------------------------


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.null_counts(t.plays, t.tracks, t.users, shared_facts(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.table_shapes(t.plays, t.tracks, t.users, shared_facts(spark, data_dir))


def duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_plays(_tables(spark, data_dir).plays)


def catalogue_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalogue_duplicates(_tables(spark, data_dir).tracks)


def late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_plays(_tables(spark, data_dir).plays)


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unparseable_dates(t.plays, t.users)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_preview(shared_facts(spark, data_dir), 10)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.data_quality_report(t.plays, t.tracks, t.users)


def users_without_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.users_without_plays(t.plays, t.tracks, t.users)


# Summaries -------------------------------------------------------------------


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.active_users(shared_facts(spark, data_dir))


def played_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.played_tracks(shared_facts(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_stats(shared_facts(spark, data_dir))


def user_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_track_totals(shared_facts(spark, data_dir))


def user_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_artist_totals(shared_facts(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_songs(shared_facts(spark, data_dir), 5)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_artists(shared_facts(spark, data_dir), 5)


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_artists(shared_facts(spark, data_dir), 5, by="play_count")


def top_list_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_list_labels(shared_facts(spark, data_dir), 5)


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.track_popularity(shared_facts(spark, data_dir))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.artist_reach(shared_facts(spark, data_dir))


def unify_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue's tracks with one name per artist; return every artist's spellings, tracks, plays and listeners."""
    tracks = _tables(spark, data_dir).tracks
    named = _written(artists.one_name_each(tracks), "unified-catalogue", data_dir)
    return artists.unified_artists(tracks, named, shared_facts(spark, data_dir))


def top_tracks_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_tracks_overall(shared_facts(spark, data_dir), 100)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_hour_heatmap(shared_facts(spark, data_dir))


def play_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.play_time_features(shared_facts(spark, data_dir))


def user_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_feature_summary(shared_facts(spark, data_dir), AS_OF)


def listening_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.listening_patterns(shared_facts(spark, data_dir), AS_OF)


def user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_preferences(shared_facts(spark, data_dir), 5, AS_OF)


def artist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.artist_index(shared_facts(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table, the left-out event ids and the artist numbering."""
    out_dir = out_dir or current_path(spark, "features", data_dir)
    facts = shared_facts(spark, data_dir)
    write_table(encoding.artist_index(facts), f"{out_dir}/artist_index")
    artists = spark.read.parquet(f"{out_dir}/artist_index")
    table, _ = encoding.feature_table(facts, AS_OF, artists)
    write_table(table, f"{out_dir}/features")
    written = spark.read.parquet(f"{out_dir}/features")
    # Plays left out for a null feature: every fact id absent from the written
    # table (reads only event ids instead of recomputing the features).
    left_out = facts.select("event_id").join(written.select("event_id"), "event_id", "left_anti")
    write_table(left_out, f"{out_dir}/left_out")
    return written


def build_full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every play, with gaps marked, and return them."""
    facts = shared_facts(spark, data_dir)
    artists = _written(encoding.artist_index(facts), "full-features/artist-index", data_dir)
    return _written(encoding.full_feature_table(facts, AS_OF, artists), "full-features/features", data_dir)


def build_year_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every listener's review of each calendar year and return them."""
    return _written(summaries.year_reviews(shared_facts(spark, data_dir), 5), "year-reviews", data_dir)


def approx_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_user_stats(shared_facts(spark, data_dir))


def approx_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_track_reach(shared_facts(spark, data_dir))


# Recommender -----------------------------------------------------------------


def play_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ratings(shared_facts(spark, data_dir), "pair")


def play_ratings_event_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ratings(shared_facts(spark, data_dir), "event")


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.split_ratings(model.ratings(shared_facts(spark, data_dir)), 80, 42)


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (once per input) and return the hold-out metrics row."""
    return shared_recommender(spark, data_dir).metrics


def tune_recommender(spark: SparkSession, data_dir: str, grid: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Grid search on validation pairs, refit the best setting on all training pairs, score it once."""
    out_dir = out_dir or current_path(spark, "tuning", data_dir)
    trained = shared_recommender(spark, data_dir)
    split = trained.ratings
    training = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test").select("user_id", "track_id", "rating")
    numbers = trained.numbers
    table, best = model.tune_als(training, grid, numbers=numbers)
    refit = model.fit_als(training, numbers=numbers, rank=best["rank"], max_iter=best["max_iter"], reg_param=best["reg_param"], seed=42)
    write_table(model.user_factors(refit), f"{out_dir}/user_factors")
    write_table(model.track_factors(refit), f"{out_dir}/track_factors")
    scored = model.predict_pairs(
        test, spark.read.parquet(f"{out_dir}/user_factors"), spark.read.parquet(f"{out_dir}/track_factors")
    )
    metrics = model.regression_metrics(scored).first()
    is_best = (
        (F.col("rank") == best["rank"]) & (F.col("reg_param") == best["reg_param"]) & (F.col("max_iter") == best["max_iter"])
    )
    result = table.select(
        "rank",
        "reg_param",
        "max_iter",
        "validation_rmse",
        is_best.alias("is_best"),
        F.when(is_best, F.lit(metrics["rmse"])).cast("double").alias("test_rmse"),
        F.when(is_best, F.lit(metrics["mae"])).cast("double").alias("test_mae"),
    )
    write_table(result, f"{out_dir}/settings")
    return spark.read.parquet(f"{out_dir}/settings")


def listener_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_recommender(spark, data_dir).user_factors


def track_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_recommender(spark, data_dir).track_factors


def predict_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_recommender(spark, data_dir).predictions


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = shared_recommender(spark, data_dir)
    catalogue = prepare.typed_tracks(_tables(spark, data_dir).tracks)
    return recommend.recommend_tracks(trained.user_factors, trained.track_factors, catalogue, 10)


def _new_tracks(spark: SparkSession, data_dir: str, targets: DataFrame | None = None, exclude: str = "top_songs") -> DataFrame:
    trained = shared_recommender(spark, data_dir)
    if exclude == "heard":
        excluded = trained.ratings
    elif exclude == "top_songs":
        facts = shared_facts(spark, data_dir)
        excluded = summaries.top_songs(facts if targets is None else prepare.select_users(facts, targets), 5)
    else:
        raise ValueError("exclude must be 'top_songs' or 'heard'")
    catalogue = prepare.typed_tracks(_tables(spark, data_dir).tracks)
    return recommend.recommend_new_tracks(
        trained.user_factors, trained.track_factors, excluded, catalogue, 10, targets=targets
    )


def recommend_new_tracks(spark: SparkSession, data_dir: str, exclude: str = "top_songs") -> DataFrame:
    """Ten tracks per listener without their five top songs, or without all they ``heard``."""
    return _new_tracks(spark, data_dir, exclude=exclude)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommended new track beside the played track that it resembles most."""
    trained = shared_recommender(spark, data_dir)
    catalogue = prepare.typed_tracks(_tables(spark, data_dir).tracks)
    return recommend.explain_recommendations(_new_tracks(spark, data_dir), trained.ratings, trained.track_factors, catalogue)


def predict_lapses(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """How likely each listener is to stop after ``cutoff``, with the weights and the loss on unseen listeners written."""
    listeners = _written(lapses.listeners_before(shared_facts(spark, data_dir), cutoff), "lapses/listeners", data_dir)
    fitted = lapses.fit_lapses(listeners)
    rows = [("intercept", None, None, fitted.intercept), *zip(lapses.FEATURES, fitted.means, fitted.deviations, fitted.weights)]
    write_table(spark.createDataFrame(rows, "feature string, mean double, deviation double, weight double"), current_path(spark, "lapses/weights", data_dir))
    predictions = lapses.lapse_probabilities(listeners, fitted)
    write_table(lapses.log_loss(predictions), current_path(spark, "lapses/log-loss", data_dir))
    return predictions


def recommend_unheard_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks per trained listener among all they never played."""
    return _new_tracks(spark, data_dir, exclude="heard")


def backtest_recommendations(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01", k: int = 10) -> DataFrame:
    """How many of ``k`` tracks recommended from plays before ``cutoff`` listeners newly play after it.

    One row for the model and one for a popularity chart.
    """
    past, later = backtest.pairs_around(shared_facts(spark, data_dir), cutoff)
    past = _written(past, "backtest/past", data_dir)
    new = _written(backtest.first_plays(past, later), "backtest/new", data_dir)
    tested = new.select("user_id").distinct()
    fitted = model.fit_als(past)
    users = _written(model.user_factors(fitted), "backtest/user-factors", data_dir)
    tracks = _written(model.track_factors(fitted), "backtest/track-factors", data_dir)
    by_model = recommend.top_candidates(users, tracks, k, tested, past)
    by_chart = backtest.popular_unheard(past, tested, k)
    return backtest.hit_rates(by_model, new, "model").unionByName(backtest.hit_rates(by_chart, new, "popularity"))


def fold_in_listeners(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01", k: int = 10) -> DataFrame:
    """``k`` recommendations for every listener with plays loaded from ``cutoff`` on, by a model fitted before it.

    Their vectors are fitted to the model's track vectors from all their plays,
    which serves even listeners that the model has never seen.
    """
    facts = shared_facts(spark, data_dir)
    seen_before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    fitted = model.fit_als(model.ratings(facts.filter(seen_before)))
    tracks = _written(model.track_factors(fitted), "fold-in/track-factors", data_dir)
    since = facts.groupBy("user_id").agg((F.count_if(seen_before) == 0).alias("is_new"), F.count_if(~seen_before).alias("_later"))
    touched = _written(since.filter("_later > 0").select("user_id", "is_new"), "fold-in/touched", data_dir)
    plays = prepare.select_users(facts, touched)
    users = _written(model.fold_in(model.ratings(plays), tracks), "fold-in/user-factors", data_dir)
    catalogue = prepare.typed_tracks(_tables(spark, data_dir).tracks)
    found = recommend.recommend_new_tracks(users, tracks, summaries.top_songs(plays, 5), catalogue, k)
    return found.join(touched, "user_id").select("user_id", "rank", "track_id", "score", "title", "artist", "is_new")


def recommend_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = _tables(spark, data_dir).lookups.select("user_id").distinct()
    return _new_tracks(spark, data_dir, targets)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommendation_coverage(
        _new_tracks(spark, data_dir), summaries.track_popularity(shared_facts(spark, data_dir))
    )


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.typed_users(_tables(spark, data_dir).users).select("user_id", "name")


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's five nearest others, written once beside the factors for all jobs that need them."""
    trained = shared_recommender(spark, data_dir)
    return trained.derived("matches", matching.similar_listeners(trained.user_factors, _names(spark, data_dir), 5))


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.best_match(similar_listeners(spark, data_dir))


def mutual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.mutual_matches(best_match(spark, data_dir))


def pair_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pairs that give every listener exactly one partner, the most similar first."""
    pairs = pairing.pair_listeners(shared_recommender(spark, data_dir).user_factors)
    return _written(pairing.attach_names(pairs, _names(spark, data_dir)), "listener-pairs", data_dir)


def compatibility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.compatibility_scores(
        _tables(spark, data_dir).responses, shared_recommender(spark, data_dir).user_factors, best_match(spark, data_dir)
    )


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.approx_similar_listeners(shared_recommender(spark, data_dir).user_factors, _names(spark, data_dir), 5)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trained track's five most similar others, for lists of more like it."""
    catalogue = prepare.typed_tracks(_tables(spark, data_dir).tracks)
    return matching.similar_tracks(shared_recommender(spark, data_dir).track_factors, catalogue, 5)


# Prompts, profiles and reports -----------------------------------------------


def persona_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a persona prompt per active listener for the text service to read."""
    prompts = reports.persona_prompts(summaries.top_list_labels(shared_facts(spark, data_dir), 5))
    return _written(prompts, "persona-prompts", data_dir)


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_evidence(similar_listeners(spark, data_dir), summaries.top_list_labels(shared_facts(spark, data_dir), 5))


def compatibility_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a prompt per listener and best match for the text service to read."""
    return _written(reports.compatibility_prompts(match_evidence(spark, data_dir)), "compatibility-prompts", data_dir)


def parse_persona_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_persona_responses(_tables(spark, data_dir).responses)


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_responses(_tables(spark, data_dir).responses)


def _profile_inputs(
    spark: SparkSession,
    data_dir: str,
    facts: DataFrame | None = None,
    targets: DataFrame | None = None,
    taste: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Inputs of profiles and reports, for all active listeners or only ``targets``.

    ``taste`` holds the listeners' vectors, the tracks' vectors and the matches, by default those of the shared recommender.
    """
    t = _tables(spark, data_dir)
    facts = facts if facts is not None else shared_facts(spark, data_dir)
    if targets is not None:
        facts = prepare.select_users(facts, targets)
    if taste is None:
        trained = shared_recommender(spark, data_dir)
        taste = trained.user_factors, trained.track_factors, similar_listeners(spark, data_dir)
    users, tracks, matches = taste
    recs = recommend.recommend_new_tracks(
        users, tracks, summaries.top_songs(facts, 5), prepare.typed_tracks(t.tracks), 10,
        targets=facts.select("user_id").distinct(),
    )
    if targets is not None:
        matches = prepare.select_users(matches, targets)
    return {
        "names": summaries.active_users(facts),
        "stats": summaries.user_stats(facts),
        "songs": summaries.top_songs(facts, 5),
        "artists": summaries.top_artists(facts, 5),
        "recommendations": recs,
        "matches": matches,
        "latest": reports.latest_responses(t.responses),
        "responses": t.responses,
    }


def _profiles_from(i: dict[str, DataFrame]) -> DataFrame:
    reasons = reports.similarity_reasons(i["responses"], i["matches"])
    return reports.user_profiles(
        i["names"], i["stats"], i["songs"], i["artists"], i["recommendations"], i["matches"], i["latest"], reasons
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested profiles of every active listener (not written)."""
    return _profiles_from(_profile_inputs(spark, data_dir))


def export_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every profile as JSON Lines (nulls kept) and return the written records."""
    out_dir = out_dir or current_path(spark, "profiles", data_dir)
    profiles = user_profiles(spark, data_dir)
    write_json_lines(profiles, out_dir)
    return spark.read.schema(profiles.schema).json(out_dir)


def user_reports(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Plain-text reports of every active listener, or of those among ``targets`` (not written)."""
    i = _profile_inputs(spark, data_dir, targets=targets)
    return reports.user_reports(i["names"], i["stats"], i["songs"], i["artists"], i["recommendations"], i["matches"], i["latest"])


def export_user_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, per_user: bool = False) -> DataFrame:
    """Write all reports as JSON Lines (and one text file per user on request)."""
    out_dir = out_dir or current_path(spark, "reports", data_dir)
    table = user_reports(spark, data_dir)
    write_table(table, f"{out_dir}/table")
    written = spark.read.parquet(f"{out_dir}/table")
    write_json_lines(written, f"{out_dir}/json")
    if per_user:
        write_text_per_key(written, f"{out_dir}/text", "user_id", "report")
    return written


def report_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report prompt per active listener for the text service to read."""
    return _written(reports.report_prompts(user_reports(spark, data_dir)), "report-prompts", data_dir)


def serve_report_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged report request; write the answers and one text file per answered request."""
    out_dir = out_dir or current_path(spark, "answers", data_dir)
    t = _tables(spark, data_dir)
    requested = t.lookups.filter(F.col("endpoint") == "report").select("user_id").distinct()
    answers = reports.serve_report_requests(t.lookups, user_reports(spark, data_dir, requested), t.users)
    write_table(answers, f"{out_dir}/answers")
    written = spark.read.parquet(f"{out_dir}/answers")
    write_text_per_key(written.filter(F.col("status") == "ok"), f"{out_dir}/text", "request_id", "report")
    return written


# Incremental batches -----------------------------------------------------------


def _merged_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    t = _tables(spark, data_dir)
    table = FactsTable(spark, out_dir or _run_dir(spark, "merged"), t.tracks, t.users)
    day = F.date_format("LoadedAt", "yyyyMMdd").cast("long")
    table.merge_many(t.plays.withColumn("_day", day), "_day")
    return table


def merge_play_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the play log into facts in daily batches of LoadedAt; return the merged facts."""
    return _merged_by_day(spark, data_dir, out_dir).facts()


def apply_catalogue_changes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Bring the plays kept in ``out_dir`` in line with the current catalogue and customer list; return what changed.

    The first run for a folder only writes the plays. Later runs admit, correct or
    remove facts without reading the play log.
    """
    t = _tables(spark, data_dir)
    kept = LabelledPlays(spark, out_dir)
    if not kept.plays.versions():
        kept.start(t.plays, t.tracks, t.users)
    return kept.apply(t.tracks, t.users)


def upsert_user_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listener stats kept by upserts, with the date of the last batch that touched each.

    Only listeners who gained facts since their stats were stored are
    recomputed, whichever day the new plays belong to, so a rerun changes
    nothing, and one after a failure between the merge and the upsert catches up.
    """
    out_dir = out_dir or _run_dir(spark, "stats")
    merged = _merged_by_day(spark, data_dir, out_dir).facts_with_batch()
    table = KeyedUpserts(spark, f"{out_dir}/user_stats", ["user_id"])
    through = F.to_date(F.max("batch").cast("string"), "yyyyMMdd").alias("updated_through")
    touched = merged.groupBy("user_id").agg(through, F.count("*").alias("play_count"))
    current = table.current()
    if current is not None:
        touched = touched.join(current, ["user_id", "updated_through", "play_count"], "left_anti")
    touched = touched.drop("play_count").persist()
    if not touched.isEmpty():
        table.upsert(summaries.user_stats(prepare.select_users(merged, touched)).join(touched, "user_id"))
    touched.unpersist()
    return table.current()


def refresh_profiles_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 2) -> DataFrame:
    """Keep profiles and reports current as daily batches of plays arrive.

    The play log is merged in LoadedAt-day batches. All days but the last
    ``days`` build the initial facts, train the recommender and give everyone a
    profile and a report. Then each further day is merged in turn. The listeners
    it touched get a new taste vector, fitted to the unchanged track vectors, so
    that even those first seen that day have recommendations and matches. Only
    their rows, and those of listeners whose matches this changes, are computed
    and upserted. Returns every current profile with its report and the day that
    last wrote it (0 for the initial ones).
    """
    out_dir = out_dir or _run_dir(spark, "refresh")
    t = _tables(spark, data_dir)
    dated = t.plays.withColumn("_day", F.date_format("LoadedAt", "yyyyMMdd").cast("long"))
    last_days = sorted(row[0] for row in dated.select("_day").distinct().orderBy(F.desc("_day")).limit(days).collect())
    table = FactsTable(spark, f"{out_dir}/facts", t.tracks, t.users)
    vectors, matches, profiles = (KeyedUpserts(spark, f"{out_dir}/{name}", ["user_id"]) for name in ("vectors", "matches", "profiles"))

    table.merge_many(dated.filter(~F.col("_day").isin(last_days)), "_day")
    train(table.facts(), f"{out_dir}/model")
    trained = TrainedRecommender(spark, f"{out_dir}/model")

    def rebuild(affected: DataFrame | None, day: int) -> None:
        taste = vectors.current()
        matches.upsert(matching.similar_listeners(taste, _names(spark, data_dir), 5, affected))
        i = _profile_inputs(spark, data_dir, table.facts(), affected, (taste, trained.track_factors, matches.current()))
        report = reports.user_reports(i["names"], i["stats"], i["songs"], i["artists"], i["recommendations"], i["matches"], i["latest"])
        rows = _profiles_from(i).join(report.select("user_id", "report"), "user_id", "left")
        profiles.upsert(rows.withColumn("refreshed_in_batch", F.lit(day).cast("long")))

    vectors.upsert(trained.user_factors.withColumn("features", F.col("features").cast("array<double>")))
    rebuild(None, 0)
    for day in last_days:
        touched = table.merge(dated.filter(F.col("_day") == day).drop("_day"), day).select("user_id").distinct()
        vectors.upsert(model.fold_in(model.ratings(prepare.select_users(table.facts(), touched)), trained.track_factors))
        affected = matching.affected_by(touched, vectors.current(), matches.current(), 5)
        path = f"{out_dir}/affected/{day}"
        write_table(affected, path)
        rebuild(spark.read.parquet(path), day)
    return profiles.current()
