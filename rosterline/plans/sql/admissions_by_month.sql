WITH s AS (
    SELECT ofndr_num, assgn_dt, coalesce(end_dt, DATE '9999-12-31') AS e
    FROM (SELECT DISTINCT * FROM ofndr_loc_hist) WHERE end_dt IS NULL OR end_dt > assgn_dt),
m AS (
    SELECT *, max(e) OVER (PARTITION BY ofndr_num ORDER BY assgn_dt, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM s),
g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR assgn_dt > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY ofndr_num ORDER BY assgn_dt, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM m),
ep AS (
    SELECT ofndr_num, min(assgn_dt) AS episode_start,
           CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS episode_end
    FROM g GROUP BY ofndr_num, episode)
SELECT month_start, sum(a) AS admissions, sum(d) AS discharges FROM (
    SELECT date_trunc('month', episode_start)::DATE AS month_start, 1 AS a, 0 AS d FROM ep
    UNION ALL
    SELECT date_trunc('month', episode_end)::DATE, 0, 1 FROM ep WHERE episode_end IS NOT NULL)
GROUP BY month_start
