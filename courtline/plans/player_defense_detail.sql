-- player_defense_detail: reference SQL over the raw tables, for comparison with the Spark query.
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
),
tbt AS (
    SELECT season, team_id,
        coalesce(sum(field_goals_made), 0.0) AS team_fg, coalesce(sum(field_goals_attempted), 0.0) AS team_fga,
        coalesce(sum(three_point_field_goals_made), 0.0) AS team_3p, coalesce(sum(free_throws_made), 0.0) AS team_ft,
        coalesce(sum(free_throws_attempted), 0.0) AS team_fta, coalesce(sum(offensive_rebounds), 0.0) AS team_orb,
        coalesce(sum(defensive_rebounds), 0.0) AS team_drb, coalesce(sum(assists), 0.0) AS team_ast,
        coalesce(sum(possession_turnovers), 0.0) AS team_tov, coalesce(sum(fouls), 0.0) AS team_pf,
        CAST(coalesce(sum(team_score), 0) AS DOUBLE) AS team_pts, coalesce(sum(blocks), 0.0) AS team_blk,
        coalesce(sum(steals), 0.0) AS team_stl
    FROM ct GROUP BY season, team_id
),
tm AS (SELECT season, team_id, coalesce(sum(minutes), 0.0) AS team_mp FROM cp GROUP BY season, team_id),
ot AS (
    SELECT season, team_id, sum(opp_fg) AS opp_fg, sum(opp_fga) AS opp_fga, sum(opp_ft) AS opp_ft,
        sum(opp_fta) AS opp_fta, sum(opp_orb) AS opp_orb, sum(opp_drb) AS opp_drb, sum(opp_tov) AS opp_tov,
        CAST(sum(coalesce(opp_team_score, 0)) AS DOUBLE) AS opp_pts
    FROM pair GROUP BY season, team_id
),
ctx AS (
    SELECT tbt.season, tbt.team_id, tm.team_mp, team_fg, team_fga, team_3p, team_ft, team_fta, team_orb, team_drb,
        team_ast, team_tov, team_pf, team_pts, team_blk, team_stl,
        opp_fg, opp_fga, opp_ft, opp_fta, opp_orb, opp_drb, opp_tov, opp_pts, team_poss
    FROM tbt JOIN tm USING (season, team_id) JOIN ot USING (season, team_id)
        JOIN (SELECT season, team_id, poss AS team_poss FROM trr) tp USING (season, team_id)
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
),
j AS (
    SELECT p.*, c.* EXCLUDE (season, team_id) FROM ptot p LEFT JOIN ctx c USING (season, team_id)
),
o1 AS (
    SELECT *, mp / (team_mp / 5 + 1e-9) AS floor_share,
        1.14 * ((team_ast - ast) / (team_fg + 1e-9)) AS q_on,
        ((team_ast / (team_mp + 1e-9)) * mp * 5 - ast) / ((team_fg / (team_mp + 1e-9)) * mp * 5 - fg + 1e-9) AS q_off,
        ((team_pts - team_ft) - (pts - ft)) / (2 * (team_fga - fga) + 1e-9) AS mate_eff,
        pow(1 - ft / (fta + 1e-9), 2) AS ft_miss,
        team_fg + (1 - pow(1 - team_ft / (team_fta + 1e-9), 2)) * team_fta * 0.4 AS team_sp,
        team_orb / (team_orb + opp_drb + 1e-9) AS orb_pct
    FROM j
),
o2 AS (
    SELECT *, least(greatest(coalesce(CASE WHEN isnan(floor_share * q_on + q_off * (1 - floor_share)) THEN NULL
            ELSE floor_share * q_on + q_off * (1 - floor_share) END, 0.0), 0.0), 1.3) AS q_assist_raw,
        team_sp / (team_fga + team_fta * 0.4 + team_tov + 1e-9) AS play_pct
    FROM o1
),
o3 AS (
    SELECT *, CASE WHEN team_mp IS NULL THEN NULL ELSE q_assist_raw END AS q_assist,
        ((1 - orb_pct) * play_pct) / ((1 - orb_pct) * play_pct + orb_pct * (1 - play_pct) + 1e-9) AS orb_w
    FROM o2
),
o4 AS (
    SELECT *, 1 - 0.5 * ((pts - ft) / (2 * fga + 1e-9)) * q_assist AS own_credit,
        1 - (team_orb / (team_sp + 1e-9)) * orb_w * play_pct AS keep,
        orb * orb_w * play_pct AS orb_part
    FROM o3
),
o5 AS (
    SELECT *, (fg * own_credit + 0.5 * mate_eff * ast + (1 - ft_miss) * 0.4 * fta) * keep + orb_part AS scoring,
        2 * (fg + 0.5 * tp) * own_credit AS pts_fg,
        2 * ((team_fg - fg + 0.5 * (team_3p - tp)) / (team_fg - fg + 1e-9)) * 0.5 * mate_eff * ast AS pts_ast
    FROM o4
),
o6 AS (
    SELECT *, scoring + (fga - fg) * (1 - 1.07 * orb_pct) + ft_miss * 0.4 * fta + tov AS poss,
        (pts_fg + pts_ast + ft) * keep + orb_part * (team_pts / (team_sp + 1e-9)) AS produced
    FROM o5
),
d1 AS (
    SELECT *, 100 * (produced / (poss + 1e-9)) AS off_rtg,
        opp_orb / (opp_orb + team_drb + 1e-9) AS opp_orb_pct, opp_fg / (opp_fga + 1e-9) AS opp_fg_pct,
        pow(1 - opp_ft / (opp_fta + 1e-9), 2) AS opp_ft_miss
    FROM o6
),
d2 AS (
    SELECT *, (opp_fg_pct * (1 - opp_orb_pct)) / (opp_fg_pct * (1 - opp_orb_pct) + (1 - opp_fg_pct) * opp_orb_pct + 1e-9) AS miss_w,
        1 - 1.07 * opp_orb_pct AS secured
    FROM d1
),
d3 AS (
    SELECT *, stl + blk * miss_w * secured + drb * (1 - miss_w) AS stops_own,
        (((opp_fga - opp_fg - team_blk) / (team_mp + 1e-9)) * miss_w * secured + (opp_tov - team_stl) / (team_mp + 1e-9)) * mp
            + (pf / (team_pf + 1e-9)) * 0.4 * opp_fta * opp_ft_miss AS stops_shared,
        100 * (opp_pts / (team_poss + 1e-9)) AS team_def,
        opp_pts / (opp_fg + (1 - opp_ft_miss) * opp_fta * 0.4 + 1e-9) AS opp_pts_sp
    FROM d2
),
d4 AS (
    SELECT *, ((stops_own + stops_shared) * team_mp) / (team_poss * mp + 1e-9) AS stop_pct FROM d3
),
r AS (
    SELECT *, team_def + 0.2 * (100 * opp_pts_sp * (1 - stop_pct) - team_def) AS def_rtg FROM d4
)
SELECT season, athlete_id, team_id, miss_w, stops_own, stops_shared, stop_pct, team_def, def_rtg FROM r WHERE team_mp IS NOT NULL
