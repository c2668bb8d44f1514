-- acquisition_counts: reference SQL over the raw tables, for comparison with the Spark query.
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
seq AS (
    SELECT *, lag(team_id) OVER w IS DISTINCT FROM team_id AS is_new_stint
    FROM cp WHERE played
    WINDOW w AS (PARTITION BY season, athlete_id ORDER BY game_date, game_id, team_id)
),
seq2 AS (
    SELECT *, CAST(sum(CAST(is_new_stint AS INTEGER)) OVER (PARTITION BY season, athlete_id
        ORDER BY game_date, game_id, team_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stint_sequence
    FROM seq
),
sb AS (
    SELECT *, CAST(athlete_id AS VARCHAR) || '-' || CAST(team_id AS VARCHAR) || '-' || CAST(stint_sequence AS VARCHAR) AS stint_id
    FROM seq2
),
rook AS (
    SELECT DISTINCT season, athlete_id FROM player_core
    WHERE athlete_id IS NOT NULL AND NOT isnan(draft_year) AND draft_year = season - 1
),
st AS (
    SELECT s.season, s.stint_id, s.athlete_id, s.team_id, s.stint_sequence, s.start_date, s.end_date, s.gp,
        CASE WHEN s.stint_sequence > 1 THEN 'team_change' WHEN r.athlete_id IS NOT NULL THEN 'rookie_debut'
             ELSE 'season_start' END AS acquisition_type,
        CASE WHEN s.stint_sequence > 1 THEN 'game_log_inference' WHEN r.athlete_id IS NOT NULL THEN 'draft_data'
             ELSE 'season_start' END AS boundary_source
    FROM (SELECT season, stint_id, any_value(athlete_id) AS athlete_id, any_value(team_id) AS team_id,
                 any_value(stint_sequence) AS stint_sequence, min(game_date) AS start_date, max(game_date) AS end_date,
                 CAST(count(DISTINCT game_id) AS BIGINT) AS gp
          FROM sb GROUP BY season, stint_id) s
    LEFT JOIN rook r ON r.season = s.season AND r.athlete_id = s.athlete_id
)
SELECT season, acquisition_type, stints,
    row_number() OVER (PARTITION BY season ORDER BY stints DESC, acquisition_type) AS rank
FROM (SELECT season, acquisition_type, count(*) AS stints FROM st GROUP BY season, acquisition_type)
