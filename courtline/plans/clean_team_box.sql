-- clean_team_box: reference SQL over the raw tables, for comparison with the Spark query.
WITH ncg AS (
    SELECT DISTINCT season, id AS game_id FROM schedules
    WHERE id IS NOT NULL AND type_id IN (4, 39)
),
rawt AS (
    SELECT DISTINCT * REPLACE (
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
        CASE WHEN isnan(fouls) THEN NULL ELSE fouls END AS fouls,
        CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END AS turnovers,
        CASE WHEN isnan(team_turnovers) THEN NULL ELSE team_turnovers END AS team_turnovers,
        CASE WHEN isnan(total_turnovers) THEN NULL ELSE total_turnovers END AS total_turnovers,
        CASE WHEN isnan(largest_lead) THEN NULL ELSE largest_lead END AS largest_lead)
    FROM team_box
),
ct AS (
    SELECT season,
        game_id,
        game_date,
        team_id,
        opponent_team_id,
        team_display_name,
        team_abbreviation,
        CASE WHEN length(team_color) > 0 THEN '#' || team_color END AS team_color,
        CASE WHEN length(team_alternate_color) > 0 THEN '#' || team_alternate_color END AS team_alternate_color,
        team_score,
        opponent_team_score,
        team_home_away,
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
        fouls,
        turnovers,
        team_turnovers,
        total_turnovers,
        greatest(total_turnovers, turnovers) AS possession_turnovers,
        coalesce(total_turnovers < turnovers, false) AS turnovers_repaired
    FROM rawt r
    WHERE season_type = 2
      AND NOT EXISTS (SELECT 1 FROM ncg n WHERE n.season = r.season AND n.game_id = r.game_id)
      AND team_id BETWEEN 1 AND 30 AND opponent_team_id BETWEEN 1 AND 30
)
SELECT * FROM ct
