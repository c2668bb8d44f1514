-- player_row_violations: reference SQL over the raw tables, for comparison with the Spark query.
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
pv AS (
    SELECT * FROM (SELECT season, game_id, game_date, team_id, athlete_id, athlete_display_name,
        list_sort(list_filter([CASE WHEN season IS NULL THEN 'null_season' END,
        CASE WHEN game_id IS NULL THEN 'null_game_id' END,
        CASE WHEN game_date IS NULL THEN 'null_game_date' END,
        CASE WHEN team_id IS NULL THEN 'null_team_id' END,
        CASE WHEN opponent_team_id IS NULL THEN 'null_opponent_team_id' END,
        CASE WHEN athlete_id IS NULL THEN 'null_athlete_id' END,
        CASE WHEN athlete_display_name IS NULL THEN 'null_athlete_display_name' END,
        CASE WHEN team_score IS NULL THEN 'null_team_score' END,
        CASE WHEN opponent_team_score IS NULL THEN 'null_opponent_team_score' END,
        CASE WHEN home_away IS NULL THEN 'null_home_away' END,
        CASE WHEN did_not_play IS NULL THEN 'null_did_not_play' END,
        CASE WHEN team_score < 0 THEN 'negative_team_score' END,
        CASE WHEN opponent_team_score < 0 THEN 'negative_opponent_team_score' END,
        CASE WHEN field_goals_made < 0 THEN 'negative_field_goals_made' END,
        CASE WHEN field_goals_attempted < 0 THEN 'negative_field_goals_attempted' END,
        CASE WHEN three_point_field_goals_made < 0 THEN 'negative_three_point_field_goals_made' END,
        CASE WHEN three_point_field_goals_attempted < 0 THEN 'negative_three_point_field_goals_attempted' END,
        CASE WHEN free_throws_made < 0 THEN 'negative_free_throws_made' END,
        CASE WHEN free_throws_attempted < 0 THEN 'negative_free_throws_attempted' END,
        CASE WHEN offensive_rebounds < 0 THEN 'negative_offensive_rebounds' END,
        CASE WHEN defensive_rebounds < 0 THEN 'negative_defensive_rebounds' END,
        CASE WHEN assists < 0 THEN 'negative_assists' END,
        CASE WHEN steals < 0 THEN 'negative_steals' END,
        CASE WHEN blocks < 0 THEN 'negative_blocks' END,
        CASE WHEN turnovers < 0 THEN 'negative_turnovers' END,
        CASE WHEN fouls < 0 THEN 'negative_fouls' END,
        CASE WHEN points < 0 THEN 'negative_points' END,
        CASE WHEN NOT (minutes BETWEEN 0 AND 73) THEN 'minutes_out_of_range' END,
        CASE WHEN coalesce(home_away NOT IN ('home', 'away'), true) THEN 'home_away_invalid' END,
        CASE WHEN field_goals_made > field_goals_attempted THEN 'fg_made_gt_attempted' END,
        CASE WHEN three_point_field_goals_made > three_point_field_goals_attempted THEN 'three_made_gt_attempted' END,
        CASE WHEN free_throws_made > free_throws_attempted THEN 'ft_made_gt_attempted' END,
        CASE WHEN three_point_field_goals_made > field_goals_made THEN 'three_made_gt_fg_made' END], lambda x: x IS NOT NULL)) AS violations FROM cp) WHERE len(violations) > 0
)
SELECT * FROM pv
