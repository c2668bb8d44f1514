-- source_audit: reference SQL over the raw tables, for comparison with the Spark query.
WITH seasons AS (
    SELECT DISTINCT CAST(regexp_extract(path, '(^|/)(player_box|team_box|schedule|player_core)_([0-9]{4})\.parquet$', 3) AS BIGINT) AS season
    FROM landing_files
    WHERE regexp_matches(path, '(^|/)(player_box|team_box|schedule|player_core)_[0-9]{4}\.parquet$')
),
kinds AS (SELECT unnest(['player_box', 'team_box', 'schedule', 'player_core']) AS kind),
files AS (SELECT regexp_extract(path, '[^/]*$') AS name, length FROM landing_files)
SELECT s.season, k.kind,
    CASE WHEN max(f.length) IS NULL THEN 'missing' WHEN max(f.length) < 10000 THEN 'too_small' ELSE 'ok' END AS status,
    max(f.length) AS length
FROM seasons s CROSS JOIN kinds k
LEFT JOIN files f ON f.name = k.kind || '_' || CAST(s.season AS VARCHAR) || '.parquet'
GROUP BY s.season, k.kind
