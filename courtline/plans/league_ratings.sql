-- league_ratings: reference SQL over the raw tables, for comparison with the Spark query.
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
pair AS (
    SELECT a.season, a.game_id, a.game_date, a.team_id, a.opponent_team_id,
        a.team_display_name, a.team_abbreviation, a.team_color, a.team_alternate_color,
        a.team_score, a.opponent_team_score, b.team_score AS opp_team_score,
        coalesce(a.field_goals_made, 0.0) AS fg, coalesce(a.field_goals_attempted, 0.0) AS fga,
        coalesce(a.free_throws_attempted, 0.0) AS fta, coalesce(a.offensive_rebounds, 0.0) AS orb,
        coalesce(a.defensive_rebounds, 0.0) AS drb, coalesce(a.possession_turnovers, 0.0) AS tov,
        coalesce(b.field_goals_made, 0.0) AS opp_fg, coalesce(b.field_goals_attempted, 0.0) AS opp_fga,
        coalesce(b.free_throws_made, 0.0) AS opp_ft, coalesce(b.free_throws_attempted, 0.0) AS opp_fta,
        coalesce(b.offensive_rebounds, 0.0) AS opp_orb, coalesce(b.defensive_rebounds, 0.0) AS opp_drb,
        coalesce(b.possession_turnovers, 0.0) AS opp_tov
    FROM ct a JOIN ct b
      ON a.season = b.season AND a.game_id = b.game_id AND b.team_id = a.opponent_team_id
),
gp AS (
    SELECT *, 0.5 * (
        (fga + 0.4 * fta - 1.07 * (orb / (orb + opp_drb + 1e-9)) * (fga - fg) + tov)
      + (opp_fga + 0.4 * opp_fta - 1.07 * (opp_orb / (opp_orb + drb + 1e-9)) * (opp_fga - opp_fg) + opp_tov)
    ) AS poss
    FROM pair
),
tr AS (
    SELECT season, team_id,
        arg_min(team_display_name, (game_date, game_id)) FILTER (WHERE team_display_name IS NOT NULL) AS name, arg_min(team_abbreviation, (game_date, game_id)) FILTER (WHERE team_abbreviation IS NOT NULL) AS abbr,
        arg_min(team_color, (game_date, game_id)) FILTER (WHERE team_color IS NOT NULL) AS primary_color, arg_min(team_alternate_color, (game_date, game_id)) FILTER (WHERE team_alternate_color IS NOT NULL) AS secondary_color,
        CAST(count(DISTINCT game_id) AS BIGINT) AS gp,
        CAST(coalesce(sum(team_score), 0) AS DOUBLE) AS pts,
        CAST(coalesce(sum(opponent_team_score), 0) AS DOUBLE) AS opp_pts,
        coalesce(sum(poss), 0.0) AS poss, coalesce(sum(poss), 0.0) AS opp_poss
    FROM gp GROUP BY season, team_id
),
trr AS (
    SELECT *, 100 * pts / (poss + 1e-9) AS off_rtg, 100 * opp_pts / (opp_poss + 1e-9) AS def_rtg,
        100 * pts / (poss + 1e-9) - 100 * opp_pts / (opp_poss + 1e-9) AS net_rtg,
        poss / (gp + 1e-9) AS pace
    FROM tr
)
SELECT season, 100 * sum(pts) / nullif(sum(poss), 0) AS league_off_rtg,
    100 * sum(opp_pts) / nullif(sum(opp_poss), 0) AS league_def_rtg
FROM trr GROUP BY season
