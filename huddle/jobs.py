"""The catalogue of jobs by name: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from huddle.plans import answers, checks, clusters, features, forecasts, ingest, modeling, team_games, validation

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """All batch jobs of the library by name."""
    return {
        "ingest_plays": ingest.ingest_plays,
        "ingest_schedule": ingest.ingest_schedule,
        "merge_score_updates": ingest.merge_score_updates,
        "weekly_refresh": ingest.weekly_refresh,
        "prepared_plays": team_games.prepared_plays,
        "offence_rollup": team_games.offence_rollup,
        "defence_rollup": team_games.defence_rollup,
        "opponent_assign": team_games.opponent_assign,
        "offence_defence_join": team_games.offence_defence_join,
        "own_defence_join": team_games.own_defence_join,
        "labelled_team_games": team_games.labelled_team_games,
        "distinct_periods": team_games.distinct_periods,
        "lagged_expanding_mean": features.lagged_expanding_mean,
        "lagged_ema": features.lagged_ema,
        "momentum_score": features.momentum_score,
        "momentum_season_reset": features.momentum_season_reset,
        "pre_match_rates": features.pre_match_rates,
        "season_to_date_snapshot": features.season_to_date_snapshot,
        "recent_form_last4": features.recent_form_last4,
        "strength_ranking": features.strength_ranking,
        "opponent_strength": features.opponent_strength,
        "build_team_game_dataset": features.build_team_game_dataset,
        "team_code_normalisation": checks.team_code_normalisation,
        "unmatched_team_codes": checks.unmatched_team_codes,
        "win_loss_records": checks.win_loss_records,
        "plays_without_schedule": checks.plays_without_schedule,
        "match_completeness": checks.match_completeness,
        "stage_row_counts": checks.stage_row_counts,
        "play_duplicates_report": checks.play_duplicates_report,
        "epa_quantiles_by_team_season": checks.epa_quantiles_by_team_season,
        "league_strength_by_season": checks.league_strength_by_season,
        "season_splits": checks.season_splits,
        "split_profile": checks.split_profile,
        "auc_by_split": checks.auc_by_split,
        "accuracy_by_split": checks.accuracy_by_split,
        "mae_by_split": checks.mae_by_split,
        "generalisation_gap": checks.generalisation_gap,
        "team_display_lookup": answers.team_display_lookup,
        "validate_matchup_requests": answers.validate_matchup_requests,
        "recent_entity_summary": answers.recent_entity_summary,
        "matchup_comparison": answers.matchup_comparison,
        "confidence_formatting": answers.confidence_formatting,
        "feature_long": modeling.feature_long,
        "standardised_features": modeling.standardised_features,
        "zero_variance_features": modeling.zero_variance_features,
        "pca_components": modeling.pca_components,
        "train_evaluate_classifier": modeling.train_evaluate_classifier,
        "train_evaluate_regressor": modeling.train_evaluate_regressor,
        "pre_match_classifier": modeling.pre_match_classifier,
        "gbt_classifier": modeling.gbt_classifier,
        "gbt_regressor": modeling.gbt_regressor,
        "batch_scoring": modeling.batch_scoring,
        "model_roundtrip": modeling.model_roundtrip,
        "score_upcoming_games": modeling.score_upcoming_games,
        "season_answers": modeling.season_answers,
        "pca_component_sweep": modeling.pca_component_sweep,
        "momentum_sweep": modeling.momentum_sweep,
        "random_forest_classifier": modeling.random_forest_classifier,
        "neural_net_classifier": modeling.neural_net_classifier,
        "logistic_classifier": modeling.logistic_classifier,
        "expanding_season_folds": modeling.expanding_season_folds,
        "random_search_cv": modeling.random_search_cv,
        "team_style_clusters": clusters.team_style_clusters,
        "game_context_clusters": clusters.game_context_clusters,
        "matchup_answers": clusters.matchup_answers,
        "upcoming_matchups": forecasts.upcoming_matchups,
        "forecast_calibration": forecasts.forecast_calibration,
        "forecast_reasons": forecasts.forecast_reasons,
        "validation_report": validation.validation_report,
        "clustered_classifier": clusters.clustered_classifier,
        "feature_drift": modeling.feature_drift,
        "feature_importance": modeling.feature_importance,
        "schedule_adjusted_ratings": checks.schedule_adjusted_ratings,
    }
