"""Reference SQL for the team-game jobs, written independently of the DataFrame code.

Each constant is a complete DuckDB statement over the input tables registered
as views under their own names (``plays``, ``games``, ``teams``, ...). Tests run
them next to the Spark jobs and compare the results.
"""

CURRENT_PLAYS_CTE = """
cur AS (
  SELECT * REPLACE (CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa)
  FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY received_at DESC) = 1
)"""

PREPARED_PLAYS_CTE = """
prep AS (
  SELECT game_id, play_id, season, week, posteam, defteam, play_type, epa, yards_gained,
    CASE WHEN coalesce(interception, 0) > 0 OR coalesce(fumble_lost, 0) > 0 THEN 1 ELSE 0 END AS turnover,
    CASE WHEN play_type = 'pass' THEN yards_gained ELSE 0.0 END AS pass_yards,
    CASE WHEN play_type = 'run' THEN yards_gained ELSE 0.0 END AS rush_yards,
    CASE WHEN epa > 0 THEN 1 ELSE 0 END AS success,
    CASE WHEN (play_type = 'pass' AND yards_gained >= 20) OR (play_type = 'run' AND yards_gained >= 10)
         THEN 1 ELSE 0 END AS explosive,
    CASE WHEN down = 3 THEN 1 ELSE 0 END AS is_third_down,
    coalesce(third_down_converted, 0) AS third_down_conv,
    CASE WHEN yardline_100 <= 20 THEN 1 ELSE 0 END AS in_red_zone,
    CASE WHEN yardline_100 <= 20 AND coalesce(touchdown, 0) <> 0 THEN 1 ELSE 0 END AS redzone_td,
    coalesce("pass", 0) AS is_pass,
    coalesce(rush, 0) AS is_rush,
    CASE WHEN coalesce("pass", 0) = 1 THEN epa ELSE 0.0 END AS pass_epa,
    CASE WHEN coalesce(rush, 0) = 1 THEN epa ELSE 0.0 END AS rush_epa,
    CASE WHEN coalesce(play_action, 0) = 1 AND coalesce("pass", 0) = 1 THEN 1 ELSE 0 END AS play_action_pass,
    coalesce(shotgun, 0) AS shotgun_play,
    coalesce(qb_dropback, 0) AS dropback,
    coalesce(sack, 0) AS sack
  FROM cur WHERE play_type IN ('run', 'pass') AND epa IS NOT NULL
)"""

OFFENCE_CTE = """
off AS (
  SELECT season, week, game_id, posteam AS team,
    count(*) AS plays,
    coalesce(sum(pass_yards), 0.0) AS pass_yards,
    coalesce(sum(rush_yards), 0.0) AS rush_yards,
    sum(turnover) AS turnovers,
    coalesce(sum(epa), 0.0) AS epa_total,
    coalesce(sum(epa), 0.0) / count(*) AS epa_per_play,
    (coalesce(sum(pass_yards), 0.0) + coalesce(sum(rush_yards), 0.0)) / count(*) AS yards_per_play,
    sum(pass_epa) / nullif(sum(is_pass), 0) AS pass_epa_per_play,
    sum(rush_epa) / nullif(sum(is_rush), 0) AS rush_epa_per_play,
    sum(success) / count(*) AS success_rate,
    sum(explosive) / count(*) AS explosive_rate,
    sum(third_down_conv) / nullif(sum(is_third_down), 0) AS third_down_conv_rate,
    sum(redzone_td) / nullif(sum(in_red_zone), 0) AS red_zone_td_rate,
    sum(is_pass) / count(*) AS pass_rate,
    sum(play_action_pass) / nullif(sum(is_pass), 0) AS play_action_rate,
    sum(shotgun_play) / count(*) AS shotgun_rate,
    sum(sack) / nullif(sum(dropback), 0) AS sack_rate,
    sum(is_pass) AS pass_plays,
    sum(is_rush) AS rush_plays,
    sum(dropback) AS dropbacks,
    sum(sack) AS sacks,
    sum(in_red_zone) AS redzone_trips,
    sum(redzone_td) AS redzone_tds
  FROM prep WHERE posteam IS NOT NULL
  GROUP BY season, week, game_id, posteam
)"""

DEFENCE_CTE = """
def AS (
  SELECT season, week, game_id, defteam AS team,
    coalesce(sum(pass_yards), 0.0) AS allowed_pass_yards,
    coalesce(sum(rush_yards), 0.0) AS allowed_rush_yards,
    sum(turnover) AS takeaways,
    coalesce(sum(epa), 0.0) AS allowed_epa_total,
    coalesce(sum(epa), 0.0) / count(*) AS allowed_epa_per_play,
    (coalesce(sum(pass_yards), 0.0) + coalesce(sum(rush_yards), 0.0)) / count(*) AS allowed_yards_per_play,
    sum(pass_epa) / nullif(sum(is_pass), 0) AS allowed_pass_epa_per_play,
    sum(rush_epa) / nullif(sum(is_rush), 0) AS allowed_rush_epa_per_play,
    sum(success) / count(*) AS allowed_success_rate,
    sum(explosive) / count(*) AS allowed_explosive_rate,
    sum(third_down_conv) / nullif(sum(is_third_down), 0) AS third_down_conv_rate_allowed,
    sum(redzone_td) / nullif(sum(in_red_zone), 0) AS red_zone_td_rate_allowed,
    sum(is_pass) / count(*) AS pass_rate_allowed,
    sum(play_action_pass) / nullif(sum(is_pass), 0) AS play_action_rate_allowed,
    sum(shotgun_play) / count(*) AS shotgun_rate_allowed,
    sum(sack) / nullif(sum(dropback), 0) AS pressure_sack_rate,
    count(*) AS plays_allowed,
    sum(is_pass) AS pass_plays_allowed,
    sum(is_rush) AS rush_plays_allowed,
    sum(dropback) AS dropbacks_allowed,
    sum(sack) AS sacks_made,
    sum(in_red_zone) AS redzone_trips_allowed,
    sum(redzone_td) AS redzone_tds_allowed
  FROM prep WHERE defteam IS NOT NULL
  GROUP BY season, week, game_id, defteam
)"""

SCHEDULE_CTE = """
sched AS (
  SELECT * FROM games WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
)"""

ASSIGNED_CTE = """
asg_all AS (
  SELECT o.season, o.week, o.game_id, o.team,
    CASE WHEN o.team = s.home_team THEN s.away_team ELSE s.home_team END AS opponent,
    CASE WHEN o.team = s.home_team THEN 1 ELSE 0 END AS team_is_home,
    CASE WHEN o.team = s.home_team THEN s.home_score ELSE s.away_score END AS team_score,
    CASE WHEN o.team = s.home_team THEN s.away_score ELSE s.home_score END AS opp_score
  FROM off o LEFT JOIN sched s ON o.game_id = s.game_id
),
asg AS (
  SELECT * FROM asg_all
  QUALIFY opponent IS NULL
       OR row_number() OVER (PARTITION BY season, week, game_id, opponent ORDER BY team) = 1
),
lab AS (
  SELECT season, week, game_id, team, opponent, team_is_home, team_score, opp_score,
    team_score - opp_score AS point_diff,
    CASE WHEN team_score - opp_score > 0 THEN 1 ELSE 0 END AS win
  FROM asg
)"""

_DEF_MEASURES = """allowed_pass_yards, allowed_rush_yards, takeaways, allowed_epa_total, allowed_epa_per_play,
  allowed_yards_per_play, allowed_pass_epa_per_play, allowed_rush_epa_per_play, allowed_success_rate,
  allowed_explosive_rate, third_down_conv_rate_allowed, red_zone_td_rate_allowed, pass_rate_allowed,
  play_action_rate_allowed, shotgun_rate_allowed, pressure_sack_rate, plays_allowed, pass_plays_allowed,
  rush_plays_allowed, dropbacks_allowed, sacks_made, redzone_trips_allowed, redzone_tds_allowed"""

PREPARED_PLAYS_SQL = f"WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE} SELECT * FROM prep"

OFFENCE_ROLLUP_SQL = f"WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE} SELECT * FROM off"

DEFENCE_ROLLUP_SQL = f"WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {DEFENCE_CTE} SELECT * FROM def"

OPPONENT_ASSIGN_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {SCHEDULE_CTE},
{ASSIGNED_CTE}
SELECT season, week, game_id, team, opponent FROM asg"""

LABELLED_TEAM_GAMES_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {SCHEDULE_CTE},
{ASSIGNED_CTE}
SELECT * FROM lab"""

OFFENCE_DEFENCE_JOIN_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {DEFENCE_CTE},
{SCHEDULE_CTE}, {ASSIGNED_CTE}
SELECT a.season, a.week, a.game_id, a.team, a.opponent, {_DEF_MEASURES}
FROM asg a LEFT JOIN def d
  ON a.season = d.season AND a.week = d.week AND a.game_id = d.game_id AND a.opponent = d.team"""

OWN_DEFENCE_JOIN_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}, {DEFENCE_CTE}
SELECT o.season, o.week, o.game_id, o.team, {_DEF_MEASURES}
FROM off o LEFT JOIN def d
  ON o.season = d.season AND o.week = d.week AND o.game_id = d.game_id AND o.team = d.team"""

DISTINCT_PERIODS_SQL = f"""WITH {CURRENT_PLAYS_CTE}, {PREPARED_PLAYS_CTE}, {OFFENCE_CTE}
SELECT p.season, p.week, p.n_games, coalesce(r.n_team_rows, 0) AS n_team_rows
FROM (SELECT season, week, count(DISTINCT game_id) AS n_games FROM prep GROUP BY season, week) p
LEFT JOIN (SELECT season, week, count(*) AS n_team_rows FROM off GROUP BY season, week) r
  ON p.season = r.season AND p.week = r.week"""
