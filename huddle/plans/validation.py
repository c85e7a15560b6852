"""The report to read before a model is trained: what is wrong with its table, what may be, and how large the splits are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.ml.splits import SPLITS, distinct_seasons
from huddle.operators import checks
from huddle.operators.dataset import FEATURE_COLUMNS
from huddle.operators.rollup import play_pairs
from huddle.plans.checks import unmatched_team_codes
from huddle.plans.features import build_team_game_dataset
from huddle.plans.inputs import team_game_inputs
from huddle.plans.modeling import run_stamp
from huddle.session import checkpointed, work_dir

REPORT = ", ".join(f"{split}_games bigint, {split}_teams bigint" for split in SPLITS) + ", issues array<string>, warnings array<string>, recommendations array<string>"


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: rows and teams of each split, issues, warnings and recommendations.

    Splits are the first six seasons, the next two and the rest; unlike
    training, the report accepts empty ones and names them. It is also stored
    below the shared work folder, beside the records of training runs.
    """
    inputs = team_game_inputs(spark, base_dir)
    labelled = checkpointed(inputs.labelled.select("season", "team"))
    seasons = distinct_seasons(labelled)
    parts = dict(zip(SPLITS, (seasons[:6], seasons[6:8], seasons[8:])))
    within = {name: F.col("season").isin(own) for name, own in parts.items()}
    sizes = labelled.agg(*[x for name, rows in within.items() for x in (F.count(F.when(rows, 1)).alias(f"{name}_games"), F.countDistinct(F.when(rows, F.col("team"))).alias(f"{name}_teams"))]).first().asDict()
    issues = [f"Empty split: {name}" for name in SPLITS if not sizes[f"{name}_games"]]
    if sizes["train_games"]:
        filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS}
        constant = build_team_game_dataset(spark, base_dir).where(within["train"]).agg(*[(F.min(f) == F.max(f)).alias(c) for c, f in filled.items()]).first()
        issues += [f"Zero variance feature: {c}" for c in FEATURE_COLUMNS if constant[c]]
    counts = {
        "played games without a row for both teams": checks.match_completeness(inputs.schedule, inputs.offence).where("NOT complete"),
        "games with plays that the schedule lacks": checks.plays_without_schedule(play_pairs(inputs.prepared), inputs.schedule),
        "team codes of the schedule, by season, that match no team": unmatched_team_codes(spark, base_dir),
    }
    warnings = [f"{n} {what}" for what, rows in counts.items() if (n := rows.count())]
    advice = ["Review issues and warnings before proceeding"] if issues or warnings else []
    report = spark.createDataFrame([(*[sizes[f"{s}_{x}"] for s in SPLITS for x in ("games", "teams")], sorted(issues), warnings, advice)], REPORT)
    report.write.json(work_dir(spark, "runs", "validation_report", run_stamp()))
    return report
