-- team_row_violations: reference SQL over the raw tables, for comparison with the Spark query.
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
),
tv AS (
    SELECT * FROM (SELECT season, game_id, game_date, team_id,
        list_sort(list_filter([CASE WHEN season IS NULL THEN 'null_season' END,
        CASE WHEN game_id IS NULL THEN 'null_game_id' END,
        CASE WHEN game_date IS NULL THEN 'null_game_date' END,
        CASE WHEN team_id IS NULL THEN 'null_team_id' END,
        CASE WHEN opponent_team_id IS NULL THEN 'null_opponent_team_id' END,
        CASE WHEN team_display_name IS NULL THEN 'null_team_display_name' END,
        CASE WHEN team_abbreviation IS NULL THEN 'null_team_abbreviation' END,
        CASE WHEN team_score IS NULL THEN 'null_team_score' END,
        CASE WHEN opponent_team_score IS NULL THEN 'null_opponent_team_score' END,
        CASE WHEN team_home_away IS NULL THEN 'null_team_home_away' END,
        CASE WHEN field_goals_made IS NULL THEN 'null_field_goals_made' END,
        CASE WHEN field_goals_attempted IS NULL THEN 'null_field_goals_attempted' END,
        CASE WHEN three_point_field_goals_made IS NULL THEN 'null_three_point_field_goals_made' END,
        CASE WHEN three_point_field_goals_attempted IS NULL THEN 'null_three_point_field_goals_attempted' END,
        CASE WHEN free_throws_made IS NULL THEN 'null_free_throws_made' END,
        CASE WHEN free_throws_attempted IS NULL THEN 'null_free_throws_attempted' END,
        CASE WHEN offensive_rebounds IS NULL THEN 'null_offensive_rebounds' END,
        CASE WHEN defensive_rebounds IS NULL THEN 'null_defensive_rebounds' END,
        CASE WHEN assists IS NULL THEN 'null_assists' END,
        CASE WHEN steals IS NULL THEN 'null_steals' END,
        CASE WHEN blocks IS NULL THEN 'null_blocks' END,
        CASE WHEN fouls IS NULL THEN 'null_fouls' END,
        CASE WHEN turnovers IS NULL THEN 'null_turnovers' END,
        CASE WHEN team_turnovers IS NULL THEN 'null_team_turnovers' END,
        CASE WHEN total_turnovers IS NULL THEN 'null_total_turnovers' END,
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
        CASE WHEN fouls < 0 THEN 'negative_fouls' END,
        CASE WHEN turnovers < 0 THEN 'negative_turnovers' END,
        CASE WHEN total_turnovers < 0 THEN 'negative_total_turnovers' END,
        CASE WHEN coalesce(team_home_away NOT IN ('home', 'away'), true) THEN 'team_home_away_invalid' END,
        CASE WHEN field_goals_made > field_goals_attempted THEN 'fg_made_gt_attempted' END,
        CASE WHEN three_point_field_goals_made > three_point_field_goals_attempted THEN 'three_made_gt_attempted' END,
        CASE WHEN free_throws_made > free_throws_attempted THEN 'ft_made_gt_attempted' END,
        CASE WHEN abs(total_turnovers - (turnovers + team_turnovers)) > 0.5 THEN 'turnover_identity' END], lambda x: x IS NOT NULL)) AS violations FROM ct) WHERE len(violations) > 0
)
SELECT * FROM tv
