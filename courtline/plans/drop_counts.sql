-- drop_counts: reference SQL over the raw tables, for comparison with the Spark query.
WITH ncg AS (
    SELECT DISTINCT season, id AS game_id FROM schedules
    WHERE id IS NOT NULL AND type_id IN (4, 39)
),
player_box_rows AS (
    SELECT season, CASE WHEN season_type IS DISTINCT FROM 2 THEN 'non_regular_season' WHEN EXISTS (SELECT 1 FROM ncg n WHERE n.season = r.season AND n.game_id = r.game_id) THEN 'non_counting_game' WHEN NOT coalesce(team_id BETWEEN 1 AND 30, false) THEN 'exhibition_team' WHEN athlete_id IS NULL THEN 'null_athlete_id' END AS reason, copies
    FROM (SELECT *, count(*) AS copies
          FROM (SELECT * REPLACE (CASE WHEN isnan(athlete_id) THEN NULL ELSE athlete_id END AS athlete_id, CASE WHEN isnan(minutes) THEN NULL ELSE minutes END AS minutes, CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus, CASE WHEN isnan(field_goals_made) THEN NULL ELSE field_goals_made END AS field_goals_made, CASE WHEN isnan(field_goals_attempted) THEN NULL ELSE field_goals_attempted END AS field_goals_attempted, CASE WHEN isnan(three_point_field_goals_made) THEN NULL ELSE three_point_field_goals_made END AS three_point_field_goals_made, CASE WHEN isnan(three_point_field_goals_attempted) THEN NULL ELSE three_point_field_goals_attempted END AS three_point_field_goals_attempted, CASE WHEN isnan(free_throws_made) THEN NULL ELSE free_throws_made END AS free_throws_made, CASE WHEN isnan(free_throws_attempted) THEN NULL ELSE free_throws_attempted END AS free_throws_attempted, CASE WHEN isnan(offensive_rebounds) THEN NULL ELSE offensive_rebounds END AS offensive_rebounds, CASE WHEN isnan(defensive_rebounds) THEN NULL ELSE defensive_rebounds END AS defensive_rebounds, CASE WHEN isnan(assists) THEN NULL ELSE assists END AS assists, CASE WHEN isnan(steals) THEN NULL ELSE steals END AS steals, CASE WHEN isnan(blocks) THEN NULL ELSE blocks END AS blocks, CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END AS turnovers, CASE WHEN isnan(fouls) THEN NULL ELSE fouls END AS fouls, CASE WHEN isnan(points) THEN NULL ELSE points END AS points) FROM player_box)
          GROUP BY ALL) r
),
player_box_drops AS (
    SELECT season, 'player_box' AS table_name, 'repeated' AS reason, sum(copies - 1) AS rows FROM player_box_rows GROUP BY season
    UNION ALL
    SELECT season, 'player_box', reason, count(*) FROM player_box_rows WHERE reason IS NOT NULL GROUP BY season, reason
),
team_box_rows AS (
    SELECT season, CASE WHEN season_type IS DISTINCT FROM 2 THEN 'non_regular_season' WHEN EXISTS (SELECT 1 FROM ncg n WHERE n.season = r.season AND n.game_id = r.game_id) THEN 'non_counting_game' WHEN NOT coalesce(team_id BETWEEN 1 AND 30 AND opponent_team_id BETWEEN 1 AND 30, false) THEN 'exhibition_team' END AS reason, copies
    FROM (SELECT *, count(*) AS copies
          FROM (SELECT * REPLACE (CASE WHEN isnan(field_goals_made) THEN NULL ELSE field_goals_made END AS field_goals_made, CASE WHEN isnan(field_goals_attempted) THEN NULL ELSE field_goals_attempted END AS field_goals_attempted, CASE WHEN isnan(three_point_field_goals_made) THEN NULL ELSE three_point_field_goals_made END AS three_point_field_goals_made, CASE WHEN isnan(three_point_field_goals_attempted) THEN NULL ELSE three_point_field_goals_attempted END AS three_point_field_goals_attempted, CASE WHEN isnan(free_throws_made) THEN NULL ELSE free_throws_made END AS free_throws_made, CASE WHEN isnan(free_throws_attempted) THEN NULL ELSE free_throws_attempted END AS free_throws_attempted, CASE WHEN isnan(offensive_rebounds) THEN NULL ELSE offensive_rebounds END AS offensive_rebounds, CASE WHEN isnan(defensive_rebounds) THEN NULL ELSE defensive_rebounds END AS defensive_rebounds, CASE WHEN isnan(assists) THEN NULL ELSE assists END AS assists, CASE WHEN isnan(steals) THEN NULL ELSE steals END AS steals, CASE WHEN isnan(blocks) THEN NULL ELSE blocks END AS blocks, CASE WHEN isnan(fouls) THEN NULL ELSE fouls END AS fouls, CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END AS turnovers, CASE WHEN isnan(team_turnovers) THEN NULL ELSE team_turnovers END AS team_turnovers, CASE WHEN isnan(total_turnovers) THEN NULL ELSE total_turnovers END AS total_turnovers, CASE WHEN isnan(largest_lead) THEN NULL ELSE largest_lead END AS largest_lead) FROM team_box)
          GROUP BY ALL) r
),
team_box_drops AS (
    SELECT season, 'team_box' AS table_name, 'repeated' AS reason, sum(copies - 1) AS rows FROM team_box_rows GROUP BY season
    UNION ALL
    SELECT season, 'team_box', reason, count(*) FROM team_box_rows WHERE reason IS NOT NULL GROUP BY season, reason
)
SELECT season, table_name, reason, CAST(rows AS BIGINT) AS rows FROM (SELECT * FROM player_box_drops UNION ALL SELECT * FROM team_box_drops) WHERE rows > 0
