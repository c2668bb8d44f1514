-- player_totals: reference SQL over the raw tables, for comparison with the Spark query.
WITH ncg AS (
    SELECT DISTINCT season, id AS game_id FROM schedules
    WHERE id IS NOT NULL AND type_id IN (4, 39)
),
rawp AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isnan(athlete_id) THEN NULL ELSE athlete_id END AS athlete_id,
        CASE WHEN isnan(minutes) THEN NULL ELSE minutes END AS minutes,
        CASE WHEN isnan(plus_minus) THEN NULL ELSE plus_minus END AS plus_minus,
        CASE WHEN isnan(field_goals_made) THEN NULL ELSE field_goals_made END AS field_goals_made,
        CASE WHEN isnan(field_goals_attempted) THEN NULL ELSE field_goals_attempted END AS field_goals_attempted,
        CASE WHEN isnan(three_point_field_goals_made) THEN NULL ELSE three_point_field_goals_made END AS three_point_field_goals_made,
        CASE WHEN isnan(three_point_field_goals_attempted) THEN NULL ELSE three_point_field_goals_attempted END AS three_point_field_goals_attempted,
        CASE WHEN isnan(free_throws_made) THEN NULL ELSE free_throws_made END AS free_throws_made,
        CASE WHEN isnan(free_throws_attempted) THEN NULL ELSE free_throws_attempted END AS free_throws_attempted,
        CASE WHEN isnan(offensive_rebounds) THEN NULL ELSE offensive_rebounds END AS offensive_rebounds,
        CASE WHEN isnan(defensive_rebounds) THEN NULL ELSE defensive_rebounds END AS defensive_rebounds,
        CASE WHEN isnan(assists) THEN NULL ELSE assists END AS assists,
        CASE WHEN isnan(steals) THEN NULL ELSE steals END AS steals,
        CASE WHEN isnan(blocks) THEN NULL ELSE blocks END AS blocks,
        CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END AS turnovers,
        CASE WHEN isnan(fouls) THEN NULL ELSE fouls END AS fouls,
        CASE WHEN isnan(points) THEN NULL ELSE points END AS points)
    FROM player_box
),
cp AS (
    SELECT season,
        game_id,
        game_date,
        team_id,
        opponent_team_id,
        CAST(athlete_id AS BIGINT) AS athlete_id,
        athlete_display_name,
        athlete_position_abbreviation,
        athlete_jersey,
        team_score,
        opponent_team_score,
        home_away,
        did_not_play,
        minutes,
        field_goals_made,
        field_goals_attempted,
        three_point_field_goals_made,
        three_point_field_goals_attempted,
        free_throws_made,
        free_throws_attempted,
        offensive_rebounds,
        defensive_rebounds,
        assists,
        steals,
        blocks,
        turnovers,
        fouls,
        points,
        minutes IS NOT NULL AS played
    FROM rawp r
    WHERE season_type = 2
      AND NOT EXISTS (SELECT 1 FROM ncg n WHERE n.season = r.season AND n.game_id = r.game_id)
      AND team_id BETWEEN 1 AND 30
      AND athlete_id IS NOT NULL
),
ptot AS (
    SELECT season, athlete_id, team_id,
        arg_min(athlete_display_name, (game_date, game_id)) FILTER (WHERE athlete_display_name IS NOT NULL) AS name, arg_min(athlete_position_abbreviation, (game_date, game_id)) FILTER (WHERE athlete_position_abbreviation IS NOT NULL) AS position,
        arg_min(athlete_jersey, (game_date, game_id)) FILTER (WHERE athlete_jersey IS NOT NULL) AS jersey,
        CAST(count(DISTINCT game_id) AS BIGINT) AS gp,
        coalesce(sum(minutes), 0.0) AS mp, coalesce(sum(field_goals_made), 0.0) AS fg,
        coalesce(sum(field_goals_attempted), 0.0) AS fga, coalesce(sum(three_point_field_goals_made), 0.0) AS tp,
        coalesce(sum(free_throws_made), 0.0) AS ft, coalesce(sum(free_throws_attempted), 0.0) AS fta,
        coalesce(sum(offensive_rebounds), 0.0) AS orb, coalesce(sum(defensive_rebounds), 0.0) AS drb,
        coalesce(sum(assists), 0.0) AS ast, coalesce(sum(steals), 0.0) AS stl, coalesce(sum(blocks), 0.0) AS blk,
        coalesce(sum(turnovers), 0.0) AS tov, coalesce(sum(fouls), 0.0) AS pf, coalesce(sum(points), 0.0) AS pts
    FROM cp WHERE played GROUP BY season, athlete_id, team_id
)
SELECT * FROM ptot
