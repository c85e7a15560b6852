"""Reference SQL (DuckDB) for the code-hygiene, audit and split jobs."""

from huddle.plans.features_sql import LABELLED_OFFENCE_CTE
from huddle.plans.team_games_sql import (
    ASSIGNED_CTE, CURRENT_PLAYS_CTE, OFFENCE_CTE, PREPARED_PLAYS_CTE, SCHEDULE_CTE, DEFENCE_CTE,
)

NORMALISED_SCHEDULE_CTE = f"""{SCHEDULE_CTE},
res AS (
  SELECT a.alias, a.first_season, a.last_season, t.abbreviation
  FROM team_aliases a LEFT JOIN teams t ON t.id = a.team_id
),
norm AS (
  SELECT s.game_id, s.season, s.week,
    coalesce((SELECT r.abbreviation FROM res r WHERE r.alias = s.home_team
              AND (r.first_season IS NULL OR s.season >= r.first_season) AND s.season <= r.last_season),
             s.home_team) AS home_team,
    coalesce((SELECT r.abbreviation FROM res r WHERE r.alias = s.away_team
              AND (r.first_season IS NULL OR s.season >= r.first_season) AND s.season <= r.last_season),
             s.away_team) AS away_team,
    s.home_score, s.away_score
  FROM sched s
)"""

TEAM_CODE_NORMALISATION_SQL = f"WITH {NORMALISED_SCHEDULE_CTE} SELECT * FROM norm"

UNMATCHED_TEAM_CODES_SQL = f"""WITH {SCHEDULE_CTE},
codes AS (
  SELECT DISTINCT game_id, season, home_team AS code FROM sched WHERE home_team IS NOT NULL
  UNION
  SELECT DISTINCT game_id, season, away_team AS code FROM sched WHERE away_team IS NOT NULL
),
miss AS (
  SELECT season, code, count(*) AS n_games FROM codes
  WHERE code NOT IN (SELECT abbreviation FROM teams WHERE abbreviation IS NOT NULL)
  GROUP BY season, code
)
SELECT m.season, m.code, m.n_games,
  (SELECT a.team_id FROM team_aliases a WHERE a.alias = m.code
     AND (a.first_season IS NULL OR m.season >= a.first_season) AND m.season <= a.last_season) AS resolved_team_id
FROM miss m"""

WIN_LOSS_RECORDS_SQL = f"""WITH {NORMALISED_SCHEDULE_CTE},
sides AS (
  SELECT season, home_team AS team, sign(home_score - away_score) AS r FROM norm
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT season, away_team AS team, sign(away_score - home_score) AS r FROM norm
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE r > 0) AS wins,
  count(*) FILTER (WHERE r < 0) AS losses, count(*) FILTER (WHERE r = 0) AS ties
FROM sides GROUP BY season, team"""

PLAYS_WITHOUT_SCHEDULE_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {SCHEDULE_CTE}
SELECT game_id, min(season) AS season, min(week) AS week, count(*) AS n_plays
FROM prep WHERE game_id NOT IN (SELECT game_id FROM sched)
GROUP BY game_id"""

MATCH_COMPLETENESS_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {SCHEDULE_CTE}
SELECT s.game_id, s.season, s.week,
  (SELECT count(*) FROM off o WHERE o.game_id = s.game_id) AS n_team_rows,
  (SELECT count(*) FROM off o WHERE o.game_id = s.game_id) = 2 AS complete
FROM sched s WHERE s.home_score IS NOT NULL AND s.away_score IS NOT NULL"""

STAGE_ROW_COUNTS_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {DEFENCE_CTE},
{SCHEDULE_CTE}, {ASSIGNED_CTE}
SELECT 'plays_read' AS stage, (SELECT count(*) FROM plays) AS n
UNION ALL SELECT 'plays_current', (SELECT count(*) FROM cur)
UNION ALL SELECT 'plays_prepared', (SELECT count(*) FROM prep)
UNION ALL SELECT 'offence_rows', (SELECT count(*) FROM off)
UNION ALL SELECT 'defence_rows', (SELECT count(*) FROM def)
UNION ALL SELECT 'schedule_games', (SELECT count(*) FROM sched)
UNION ALL SELECT 'labelled_rows', (SELECT count(*) FROM lab)"""

PLAY_DUPLICATES_REPORT_SQL = """WITH g AS (SELECT * FROM plays WHERE game_id IS NOT NULL),
latest AS (
  SELECT game_id, play_id, (epa IS NULL OR isnan(epa)) AS no_epa FROM g WHERE play_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY received_at DESC) = 1
),
d AS (SELECT game_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM g) GROUP BY game_id),
m AS (SELECT game_id, count(*) AS n_messages, count(DISTINCT play_id) AS n_plays FROM g GROUP BY game_id),
e AS (SELECT game_id, count(*) FILTER (WHERE no_epa) AS n_null_epa FROM latest GROUP BY game_id)
SELECT m.game_id, m.n_messages, m.n_plays, m.n_messages - d.n_distinct AS n_exact_repeats,
  d.n_distinct - m.n_plays AS n_superseded, coalesce(e.n_null_epa, 0) AS n_null_epa
FROM m JOIN d ON m.game_id = d.game_id LEFT JOIN e ON e.game_id = m.game_id"""

EPA_QUANTILES_BY_TEAM_SEASON_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE},
s AS (SELECT season, posteam AS team, list_sort(list(epa)) AS v, count(*) AS n FROM prep
      WHERE posteam IS NOT NULL GROUP BY season, posteam)
SELECT season, team, n AS n_plays,
  v[CAST(greatest(ceil(0.1 * n), 1) AS BIGINT)] AS p10,
  v[CAST(greatest(ceil(0.5 * n), 1) AS BIGINT)] AS p50,
  v[CAST(greatest(ceil(0.9 * n), 1) AS BIGINT)] AS p90
FROM s"""

SPLIT_CTE = f"""{LABELLED_OFFENCE_CTE},
seasons AS (SELECT season, dense_rank() OVER (ORDER BY season) AS r FROM (SELECT DISTINCT season FROM lo)),
sp AS (
  SELECT season, CASE WHEN r <= 6 THEN 'train' WHEN r <= 8 THEN 'validation' ELSE 'test' END AS split
  FROM seasons WHERE (SELECT count(*) FROM seasons) >= 9
),
ls AS (SELECT lo.*, sp.split FROM lo JOIN sp ON lo.season = sp.season)"""

SEASON_SPLITS_SQL = f"WITH {SPLIT_CTE} SELECT season, split FROM sp"

SPLIT_PROFILE_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n_rows, count(DISTINCT team) AS n_teams FROM ls GROUP BY split"""

ACCURACY_BY_SPLIT_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n_rows,
  avg(CASE WHEN (CASE WHEN epa_per_play > 0 THEN 1 ELSE 0 END) = win THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ls GROUP BY split"""

MAE_BY_SPLIT_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n_rows, avg(abs(point_diff - epa_total)) AS mae
FROM ls WHERE point_diff IS NOT NULL GROUP BY split"""

_AUC_CTE = f"""{SPLIT_CTE},
sc AS (SELECT split, win, coalesce(epa_per_play, 0.0) AS score FROM ls),
rk AS (
  SELECT split, win,
    rank() OVER (PARTITION BY split ORDER BY score) + (count(*) OVER (PARTITION BY split, score) - 1) / 2.0 AS ar
  FROM sc
),
auc AS (
  SELECT split, count(*) FILTER (WHERE win = 1) AS n_pos, count(*) FILTER (WHERE win = 0) AS n_neg,
    CASE WHEN count(*) FILTER (WHERE win = 1) > 0 AND count(*) FILTER (WHERE win = 0) > 0 THEN
      (sum(ar) FILTER (WHERE win = 1)
       - count(*) FILTER (WHERE win = 1) * (count(*) FILTER (WHERE win = 1) + 1) / 2.0)
      / (count(*) FILTER (WHERE win = 1) * count(*) FILTER (WHERE win = 0)) END AS roc_auc
  FROM rk GROUP BY split
),
acc AS (
  SELECT split,
    avg(CASE WHEN (CASE WHEN epa_per_play > 0 THEN 1 ELSE 0 END) = win THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM ls GROUP BY split
)"""

AUC_BY_SPLIT_SQL = f"WITH {_AUC_CTE} SELECT split, n_pos, n_neg, roc_auc FROM auc"

GENERALISATION_GAP_SQL = f"""WITH {_AUC_CTE}
SELECT
  (SELECT accuracy FROM acc WHERE split = 'train') - (SELECT accuracy FROM acc WHERE split = 'validation')
    AS train_val_gap_acc,
  (SELECT accuracy FROM acc WHERE split = 'validation') - (SELECT accuracy FROM acc WHERE split = 'test')
    AS val_test_gap_acc,
  (SELECT roc_auc FROM auc WHERE split = 'train') - (SELECT roc_auc FROM auc WHERE split = 'validation')
    AS train_val_gap_auc,
  (SELECT roc_auc FROM auc WHERE split = 'validation') - (SELECT roc_auc FROM auc WHERE split = 'test')
    AS val_test_gap_auc
WHERE EXISTS (SELECT 1 FROM sp)"""

LEAGUE_STRENGTH_BY_SEASON_SQL = f"""WITH {LABELLED_OFFENCE_CTE},
lg AS (
  SELECT lo.*, s.league FROM lo JOIN sched s ON s.game_id = lo.game_id WHERE s.league IS NOT NULL
),
pt AS (SELECT league, season, team, avg(win) AS ws FROM lg GROUP BY league, season, team)
SELECT g.league, g.season, t.n_teams, g.n_games, g.mean_epa_per_play, t.win_share_sd
FROM (SELECT league, season, count(DISTINCT game_id) AS n_games, avg(epa_per_play) AS mean_epa_per_play
      FROM lg GROUP BY league, season) g
JOIN (SELECT league, season, count(*) AS n_teams, stddev_pop(ws) AS win_share_sd FROM pt GROUP BY league, season) t
  ON g.league = t.league AND g.season = t.season"""
