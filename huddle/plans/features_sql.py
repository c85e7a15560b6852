"""Reference SQL for the rolling-feature jobs (DuckDB, brute force where possible).

The exponential average is written as its closed form over a self-join, valid
because the default metric (explosive_rate) is never null on a team-game row;
standings are recomputed from all earlier rows of the season for every week.
"""

from huddle.plans.team_games_sql import (
    ASSIGNED_CTE, CURRENT_PLAYS_CTE, OFFENCE_CTE, PREPARED_PLAYS_CTE, SCHEDULE_CTE,
)

LABELLED_OFFENCE_CTE = f"""{CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {SCHEDULE_CTE},
{ASSIGNED_CTE},
lo AS (
  SELECT l.*, o.* EXCLUDE (season, week, game_id, team)
  FROM lab l JOIN off o ON l.season = o.season AND l.week = o.week AND l.game_id = o.game_id AND l.team = o.team
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY season, week, game_id) AS k FROM lo
),
ks AS (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY week, game_id) AS ks FROM lo
)"""

LAGGED_EXPANDING_MEAN_SQL = f"""WITH {LABELLED_OFFENCE_CTE}
SELECT season, week, game_id, team,
  avg(explosive_rate) OVER (PARTITION BY team ORDER BY season, week, game_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mean
FROM lo"""

_EMA_ALPHA = "(2.0 / 6.0)"

LAGGED_EMA_SQL = f"""WITH {LABELLED_OFFENCE_CTE}
SELECT x.season, x.week, x.game_id, x.team,
  sum(y.explosive_rate * (CASE WHEN y.k = 1 THEN 1.0 ELSE {_EMA_ALPHA} END)
      * pow(1 - {_EMA_ALPHA}, x.k - 1 - y.k)) AS prev_ema
FROM k x LEFT JOIN k y ON x.team = y.team AND y.k < x.k
GROUP BY x.season, x.week, x.game_id, x.team"""


def _momentum_sql(part: str, idx: str, src: str, order: str) -> str:
    return f"""WITH {LABELLED_OFFENCE_CTE},
e AS (
  SELECT x.season, x.week, x.game_id, x.team,
    sum(y.explosive_rate * (CASE WHEN y.{idx} = 1 THEN 1.0 ELSE {_EMA_ALPHA} END)
        * pow(1 - {_EMA_ALPHA}, x.{idx} - 1 - y.{idx})) AS prev_ema
  FROM {src} x LEFT JOIN {src} y ON {' AND '.join(f'x.{p} = y.{p}' for p in part.split(', '))} AND y.{idx} < x.{idx}
  GROUP BY x.season, x.week, x.game_id, x.team
),
m AS (
  SELECT season, week, game_id, team,
    avg(explosive_rate) OVER (PARTITION BY {part} ORDER BY {order}
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mean
  FROM lo
),
d AS (
  SELECT e.season, e.week, e.game_id, e.team, e.prev_ema - m.prev_mean AS delta
  FROM e JOIN m ON e.season = m.season AND e.week = m.week AND e.game_id = m.game_id AND e.team = m.team
),
z AS (
  SELECT *,
    avg(delta) OVER w AS mu, stddev_samp(delta) OVER w AS sd, count(delta) OVER w AS n
  FROM d
  WINDOW w AS (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT season, week, game_id, team,
  coalesce(round_even(CASE WHEN n >= 2 AND sd >= 1e-12 THEN (delta - mu) / sd END, 4), 0.0) AS momentum_score
FROM z"""


MOMENTUM_SCORE_SQL = _momentum_sql("team", "k", "k", "season, week, game_id")

MOMENTUM_SEASON_RESET_SQL = _momentum_sql("team, season", "ks", "ks", "week, game_id")

STANDINGS_CTE = f"""{LABELLED_OFFENCE_CTE},
weeks AS (SELECT DISTINCT season, week FROM lo),
hist AS (
  SELECT w.season, w.week, g.team, g.epa_per_play, g.win,
    row_number() OVER (PARTITION BY w.season, w.week, g.team ORDER BY g.week DESC, g.game_id DESC) AS back
  FROM weeks w JOIN lo g ON g.season = w.season AND g.week < w.week
),
snap AS (
  SELECT season, week, team, count(*) AS n_games, avg(epa_per_play) AS epa_avg, avg(win) AS win_pct,
    avg(epa_per_play) FILTER (WHERE back <= 4) AS recent_form_epa
  FROM hist GROUP BY season, week, team
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, week ORDER BY epa_avg DESC NULLS LAST, team) AS rank
  FROM snap
)"""

SEASON_TO_DATE_SNAPSHOT_SQL = f"""WITH {STANDINGS_CTE}
SELECT season, week, team, n_games, epa_avg, win_pct FROM snap"""

RECENT_FORM_LAST4_SQL = f"""WITH {STANDINGS_CTE}
SELECT season, week, team, recent_form_epa FROM snap"""

STRENGTH_RANKING_SQL = f"""WITH {STANDINGS_CTE}
SELECT season, week, team, CAST(rank AS INTEGER) AS rank FROM ranked"""

OPPONENT_STRENGTH_SQL = f"""WITH {STANDINGS_CTE},
o AS (
  SELECT l.season, l.week, l.game_id, l.team,
    coalesce(r.epa_avg, 0.0) AS opp_season_epa_avg,
    coalesce(r.recent_form_epa, 0.0) AS opp_recent_form_epa,
    coalesce(r.win_pct, 0.5) AS opp_win_pct_to_date,
    coalesce(CAST(r.rank AS DOUBLE), 16.5) AS opp_strength_ranking
  FROM lo l LEFT JOIN ranked r ON r.season = l.season AND r.week = l.week AND r.team = l.opponent
)
SELECT *, 0.4 * opp_season_epa_avg + 0.3 * opp_recent_form_epa + 0.2 * (opp_win_pct_to_date - 0.5)
          + 0.1 * (16.5 - opp_strength_ranking) / 32 AS opp_composite_strength
FROM o"""

PRE_MATCH_RATES_SQL = f"""WITH {LABELLED_OFFENCE_CTE}
SELECT season, week, game_id, team,
  avg(epa_per_play) OVER w AS pre_epa_per_play,
  avg(yards_per_play) OVER w AS pre_yards_per_play,
  avg(pass_epa_per_play) OVER w AS pre_pass_epa_per_play,
  avg(rush_epa_per_play) OVER w AS pre_rush_epa_per_play,
  avg(success_rate) OVER w AS pre_success_rate,
  avg(explosive_rate) OVER w AS pre_explosive_rate,
  avg(third_down_conv_rate) OVER w AS pre_third_down_conv_rate,
  avg(red_zone_td_rate) OVER w AS pre_red_zone_td_rate,
  avg(pass_rate) OVER w AS pre_pass_rate,
  avg(play_action_rate) OVER w AS pre_play_action_rate,
  avg(shotgun_rate) OVER w AS pre_shotgun_rate,
  avg(sack_rate) OVER w AS pre_sack_rate
FROM lo
WINDOW w AS (PARTITION BY team ORDER BY season, week, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
