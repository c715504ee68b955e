WITH {population_ctes},
s AS (
    SELECT ofndr_num, assgn_dt, coalesce(end_dt, DATE '9999-12-31') AS e
    FROM (SELECT DISTINCT * FROM ofndr_loc_hist) WHERE end_dt IS NULL OR end_dt > assgn_dt),
m AS (
    SELECT *, max(e) OVER (PARTITION BY ofndr_num ORDER BY assgn_dt, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM s),
g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR assgn_dt > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY ofndr_num ORDER BY assgn_dt, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM m),
ep AS (SELECT ofndr_num, min(assgn_dt) AS episode_start, max(e) AS episode_end FROM g GROUP BY ofndr_num, episode),
f AS (SELECT ofndr_num, min(assgn_dt) AS since FROM population GROUP BY ofndr_num)
SELECT f.ofndr_num, CAST({report_date} - f.since AS INTEGER) AS days_at_facility,
       CAST({report_date} - ep.episode_start AS INTEGER) AS days_in_custody
FROM f LEFT JOIN ep ON ep.ofndr_num = f.ofndr_num AND ep.episode_start <= {report_date} AND ep.episode_end > {report_date}
