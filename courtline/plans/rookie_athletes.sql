-- rookie_athletes: reference SQL over the raw tables, for comparison with the Spark query.
SELECT DISTINCT season, athlete_id FROM player_core
WHERE athlete_id IS NOT NULL AND NOT isnan(draft_year) AND draft_year = season - 1
