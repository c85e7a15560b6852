"""Every job with a fixed answer against its independent DuckDB statement."""

import pytest

from helpers import assert_frames_match, duck
from huddle.plans import (
    answers, answers_sql, checks, checks_sql, features, features_sql, ingest, ingest_sql, team_games, team_games_sql,
)

K = ["season", "week", "game_id", "team"]
W = ["season", "week", "team"]

CASES = [
    ("ingest_plays", ingest.ingest_plays, ingest_sql.INGEST_PLAYS_SQL, ["game_id", "play_id"]),
    ("ingest_schedule", ingest.ingest_schedule, ingest_sql.INGEST_SCHEDULE_SQL, ["game_id"]),
    ("merge_score_updates", ingest.merge_score_updates, ingest_sql.MERGE_SCORE_UPDATES_SQL, ["game_id"]),
    ("weekly_refresh", ingest.weekly_refresh, ingest_sql.WEEKLY_REFRESH_SQL, K),
    ("prepared_plays", team_games.prepared_plays, team_games_sql.PREPARED_PLAYS_SQL, ["game_id", "play_id"]),
    ("offence_rollup", team_games.offence_rollup, team_games_sql.OFFENCE_ROLLUP_SQL, K),
    ("defence_rollup", team_games.defence_rollup, team_games_sql.DEFENCE_ROLLUP_SQL, K),
    ("opponent_assign", team_games.opponent_assign, team_games_sql.OPPONENT_ASSIGN_SQL, K),
    ("labelled_team_games", team_games.labelled_team_games, team_games_sql.LABELLED_TEAM_GAMES_SQL, K),
    ("offence_defence_join", team_games.offence_defence_join, team_games_sql.OFFENCE_DEFENCE_JOIN_SQL, K),
    ("own_defence_join", team_games.own_defence_join, team_games_sql.OWN_DEFENCE_JOIN_SQL, K),
    ("distinct_periods", team_games.distinct_periods, team_games_sql.DISTINCT_PERIODS_SQL, ["season", "week"]),
    ("lagged_expanding_mean", features.lagged_expanding_mean, features_sql.LAGGED_EXPANDING_MEAN_SQL, K),
    ("lagged_ema", features.lagged_ema, features_sql.LAGGED_EMA_SQL, K),
    ("momentum_score", features.momentum_score, features_sql.MOMENTUM_SCORE_SQL, K),
    ("momentum_season_reset", features.momentum_season_reset, features_sql.MOMENTUM_SEASON_RESET_SQL, K),
    ("pre_match_rates", features.pre_match_rates, features_sql.PRE_MATCH_RATES_SQL, K),
    ("season_to_date_snapshot", features.season_to_date_snapshot, features_sql.SEASON_TO_DATE_SNAPSHOT_SQL, W),
    ("recent_form_last4", features.recent_form_last4, features_sql.RECENT_FORM_LAST4_SQL, W),
    ("strength_ranking", features.strength_ranking, features_sql.STRENGTH_RANKING_SQL, W),
    ("opponent_strength", features.opponent_strength, features_sql.OPPONENT_STRENGTH_SQL, K),
    ("team_code_normalisation", checks.team_code_normalisation, checks_sql.TEAM_CODE_NORMALISATION_SQL, ["game_id"]),
    ("unmatched_team_codes", checks.unmatched_team_codes, checks_sql.UNMATCHED_TEAM_CODES_SQL, ["season", "code"]),
    ("win_loss_records", checks.win_loss_records, checks_sql.WIN_LOSS_RECORDS_SQL, ["season", "team"]),
    ("plays_without_schedule", checks.plays_without_schedule, checks_sql.PLAYS_WITHOUT_SCHEDULE_SQL, ["game_id"]),
    ("match_completeness", checks.match_completeness, checks_sql.MATCH_COMPLETENESS_SQL, ["game_id"]),
    ("stage_row_counts", checks.stage_row_counts, checks_sql.STAGE_ROW_COUNTS_SQL, ["stage"]),
    ("play_duplicates_report", checks.play_duplicates_report, checks_sql.PLAY_DUPLICATES_REPORT_SQL, ["game_id"]),
    ("epa_quantiles_by_team_season", checks.epa_quantiles_by_team_season,
     checks_sql.EPA_QUANTILES_BY_TEAM_SEASON_SQL, ["season", "team"]),
    ("league_strength_by_season", checks.league_strength_by_season,
     checks_sql.LEAGUE_STRENGTH_BY_SEASON_SQL, ["league", "season"]),
    ("team_display_lookup", answers.team_display_lookup, answers_sql.TEAM_DISPLAY_LOOKUP_SQL, ["code"]),
    ("validate_matchup_requests", answers.validate_matchup_requests,
     answers_sql.VALIDATE_MATCHUP_REQUESTS_SQL, ["request_id"]),
    ("recent_entity_summary", answers.recent_entity_summary, answers_sql.RECENT_ENTITY_SUMMARY_SQL, ["team"]),
    ("matchup_comparison", answers.matchup_comparison, answers_sql.MATCHUP_COMPARISON_SQL, ["request_id"]),
    ("confidence_formatting", answers.confidence_formatting, answers_sql.CONFIDENCE_FORMATTING_SQL, K),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_mid(spark, mid_dir, name, job, sql, keys):
    assert_frames_match(job(spark, mid_dir).toPandas(), duck(sql, mid_dir), keys, tol=1e-6)


ODD_CASES = [c for c in CASES if c[0] in {
    "ingest_plays", "merge_score_updates", "prepared_plays", "offence_rollup", "labelled_team_games",
    "offence_defence_join", "momentum_score", "opponent_strength", "play_duplicates_report", "team_code_normalisation", "validate_matchup_requests",
    "recent_entity_summary", "stage_row_counts",
}]


@pytest.mark.parametrize("name,job,sql,keys", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_odd(spark, odd_dir, name, job, sql, keys):
    assert_frames_match(job(spark, odd_dir).toPandas(), duck(sql, odd_dir), keys, tol=1e-6)


def test_split_jobs_on_thirteen_seasons(spark, large_dir):
    for job, sql, keys in [
        (checks.season_splits, checks_sql.SEASON_SPLITS_SQL, ["season"]),
        (checks.split_profile, checks_sql.SPLIT_PROFILE_SQL, ["split"]),
        (checks.auc_by_split, checks_sql.AUC_BY_SPLIT_SQL, ["split"]),
        (checks.accuracy_by_split, checks_sql.ACCURACY_BY_SPLIT_SQL, ["split"]),
        (checks.mae_by_split, checks_sql.MAE_BY_SPLIT_SQL, ["split"]),
        (checks.generalisation_gap, checks_sql.GENERALISATION_GAP_SQL, ["train_val_gap_acc"]),
    ]:
        got = job(spark, large_dir).toPandas()
        assert len(got) > 0
        assert_frames_match(got, duck(sql, large_dir), keys, tol=1e-9)


def test_reruns_leave_stored_tables_unchanged(spark, mid_dir):
    first = ingest.ingest_plays(spark, mid_dir).toPandas()
    again = ingest.ingest_plays(spark, mid_dir).toPandas()
    assert_frames_match(again, first, ["game_id", "play_id"], tol=0.0)
    merged_twice = ingest.merge_score_updates(spark, mid_dir).toPandas()
    assert_frames_match(merged_twice, duck(ingest_sql.MERGE_SCORE_UPDATES_SQL, mid_dir), ["game_id"])


def test_weekly_refresh_replaces_only_its_season(spark, mid_dir):
    from huddle.sources.store import table_dir

    older = ingest.weekly_refresh(spark, mid_dir, 2023).toPandas()
    latest = ingest.weekly_refresh(spark, mid_dir).toPandas()
    stored = spark.read.parquet(table_dir(spark, mid_dir, "labelled_team_games")).toPandas()
    kept = stored[stored.season == 2023][older.columns]
    assert_frames_match(kept, older, K, tol=0.0)
    assert set(stored.season) >= {2023, int(latest.season.iloc[0])}
