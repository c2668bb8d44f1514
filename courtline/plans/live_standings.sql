-- Standings of the regular season from distinct team lines between real teams.
WITH non_counting AS (
    SELECT DISTINCT season, id AS game_id FROM schedules WHERE type_id IN (4, 39)
), lines AS (
    SELECT DISTINCT * FROM team_box
    WHERE season_type = 2 AND team_id BETWEEN 1 AND 30 AND opponent_team_id BETWEEN 1 AND 30
      AND (season, game_id) NOT IN (SELECT (season, game_id) FROM non_counting WHERE game_id IS NOT NULL)
), totals AS (
    SELECT season, team_id, count(*) AS games,
           count(*) FILTER (team_score > opponent_team_score) AS wins,
           count(*) FILTER (team_score < opponent_team_score) AS losses,
           coalesce(sum(team_score), 0)::BIGINT AS points_for,
           coalesce(sum(opponent_team_score), 0)::BIGINT AS points_against,
           max(game_date) AS last_game
    FROM lines GROUP BY season, team_id
), shares AS (
    SELECT *, CASE WHEN wins + losses > 0 THEN wins::DOUBLE / (wins + losses) END AS win_pct FROM totals
)
SELECT season, team_id, games, wins, losses, win_pct, points_for, points_against, last_game,
       row_number() OVER (PARTITION BY season
                          ORDER BY win_pct DESC NULLS LAST, points_for - points_against DESC, team_id) AS rank
FROM shares
