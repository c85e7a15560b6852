"""Reference SQL (DuckDB) for the answer jobs."""

from huddle.plans.features_sql import MOMENTUM_SCORE_SQL, LABELLED_OFFENCE_CTE

TEAM_DISPLAY_LOOKUP_SQL = """WITH codes AS (
  SELECT team_a AS code FROM matchup_requests WHERE team_a IS NOT NULL
  UNION SELECT team_b FROM matchup_requests WHERE team_b IS NOT NULL
)
SELECT c.code, CASE WHEN t.id IS NOT NULL THEN t.city || ' ' || t.name ELSE upper(c.code) END AS display_name,
  t.id IS NOT NULL AS matched
FROM codes c LEFT JOIN teams t ON t.id = lower(c.code)"""

VALIDATE_MATCHUP_REQUESTS_SQL = """WITH r AS (
  SELECT *, (team_a IS NULL OR team_a = '' OR team_b IS NULL OR team_b = '') AS missing FROM matchup_requests
)
SELECT r.request_id,
  CASE WHEN NOT missing THEN coalesce(ta.abbreviation, upper(r.team_a)) END AS team_a_code,
  CASE WHEN NOT missing THEN coalesce(tb.abbreviation, upper(r.team_b)) END AS team_b_code,
  CASE WHEN missing THEN 'missing_side' ELSE 'ok' END AS status
FROM r LEFT JOIN teams ta ON ta.id = lower(r.team_a) LEFT JOIN teams tb ON tb.id = lower(r.team_b)"""


SUMMARY_CTE = f"""{LABELLED_OFFENCE_CTE},
mom AS ({MOMENTUM_SCORE_SQL}),
last5 AS (
  SELECT lo.team, lo.win, lo.epa_per_play, lo.success_rate, mom.momentum_score,
    row_number() OVER (PARTITION BY lo.team ORDER BY lo.season DESC, lo.week DESC, lo.game_id DESC) AS back
  FROM lo JOIN mom ON lo.season = mom.season AND lo.week = mom.week AND lo.game_id = mom.game_id AND lo.team = mom.team
),
summ AS (
  SELECT l.team,
    CASE WHEN t.abbreviation IS NOT NULL THEN t.city || ' ' || t.name ELSE l.team END AS name,
    CAST(sum(l.win) AS VARCHAR) || '-' || CAST(count(*) - sum(l.win) AS VARCHAR) AS record,
    avg(l.epa_per_play) AS epa_per_play,
    100 * avg(l.success_rate) AS success_rate,
    list(CASE WHEN l.win = 1 THEN 'W' ELSE 'L' END ORDER BY l.back DESC) AS recent_form,
    avg(l.momentum_score) AS momentum_score
  FROM last5 l LEFT JOIN teams t ON t.abbreviation = l.team
  WHERE l.back <= 5
  GROUP BY l.team, t.abbreviation, t.city, t.name
)"""

RECENT_ENTITY_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summ"

MATCHUP_COMPARISON_SQL = f"""WITH {SUMMARY_CTE},
v AS ({VALIDATE_MATCHUP_REQUESTS_SQL}),
j AS (
  SELECT v.request_id, v.team_a_code, v.team_b_code,
    coalesce(a.epa_per_play, 0.0) - coalesce(b.epa_per_play, 0.0) AS d,
    coalesce(a.momentum_score, 0.0) - coalesce(b.momentum_score, 0.0) AS dm,
    coalesce(a.success_rate, 0.0) - coalesce(b.success_rate, 0.0) AS ds
  FROM v LEFT JOIN summ a ON a.team = v.team_a_code LEFT JOIN summ b ON b.team = v.team_b_code
  WHERE v.status = 'ok'
)
SELECT request_id, round_even(d, 3) AS epa_diff, round_even(dm / 100, 2) AS momentum_factor,
  round_even(ds / 100, 2) AS success_factor,
  CASE WHEN d > 0 THEN team_a_code WHEN d < 0 THEN team_b_code ELSE 'neutral' END AS favours
FROM j"""

CONFIDENCE_FORMATTING_SQL = f"""WITH {LABELLED_OFFENCE_CTE}
SELECT season, week, game_id, team, opponent, success_rate > 0.5 AS predicted_win,
  round_even(success_rate, 3) AS win_probability,
  least(95.0, greatest(50.0, abs(success_rate - 0.5) * 200)) AS confidence,
  CAST(trunc(least(95.0, greatest(50.0, abs(success_rate - 0.5) * 200))) AS INTEGER) AS confidence_int
FROM lo"""
