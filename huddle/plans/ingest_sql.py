"""Reference SQL (DuckDB) for the ingestion jobs."""

from huddle.plans.team_games_sql import CURRENT_PLAYS_CTE, LABELLED_TEAM_GAMES_SQL, SCHEDULE_CTE

INGEST_PLAYS_SQL = f"WITH {CURRENT_PLAYS_CTE} SELECT * FROM cur"

INGEST_SCHEDULE_SQL = f"WITH {SCHEDULE_CTE} SELECT * FROM sched"

# Merging later versions into the earlier table converges to the current schedule.
MERGE_SCORE_UPDATES_SQL = INGEST_SCHEDULE_SQL

WEEKLY_REFRESH_SQL = f"""SELECT season, week, game_id, team, opponent, win, point_diff, team_is_home, team_score,
  opp_score
FROM ({LABELLED_TEAM_GAMES_SQL}) WHERE season = (SELECT max(season) FROM plays)"""
