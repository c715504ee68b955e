WITH stays AS (
    SELECT DISTINCT ofndr_num, assgn_dt AS s, coalesce(end_dt, DATE '9999-12-31') AS e FROM ofndr_loc_hist
    WHERE end_dt IS NULL OR end_dt > assgn_dt
),
starts AS (
    SELECT DISTINCT ofndr_num, s FROM stays a WHERE NOT EXISTS (
        SELECT 1 FROM stays b WHERE b.ofndr_num = a.ofndr_num AND b.s < a.s AND b.e >= a.s)
),
spans AS (SELECT ofndr_num, s, lead(s) OVER (PARTITION BY ofndr_num ORDER BY s) AS nxt FROM starts),
episodes AS (
    SELECT p.ofndr_num, p.s, max(x.e) AS e FROM spans p
    JOIN stays x ON x.ofndr_num = p.ofndr_num AND x.s >= p.s AND (p.nxt IS NULL OR x.s < p.nxt)
    WHERE p.s < {today} GROUP BY p.ofndr_num, p.s
),
found AS (
    SELECT e.ofndr_num, e.s, e.e, min(greatest(c.stat_beg_dt, e.s)) FILTER (WHERE c.stat_beg_dt IS NOT NULL) AS sentenced_dt
    FROM episodes e LEFT JOIN ofndr_lgl_stat c ON c.ofndr_num = e.ofndr_num AND c.lgl_stat_cd = 'C'
        AND greatest(c.stat_beg_dt, e.s) < least(coalesce(c.stat_end_dt, DATE '9999-12-31'), e.e, {today})
    GROUP BY e.ofndr_num, e.s, e.e
)
SELECT ofndr_num, s AS episode_start, nullif(e, DATE '9999-12-31') AS episode_end, sentenced_dt,
       CAST(coalesce(sentenced_dt, least(e, {today})) - s AS INTEGER) AS days_unsentenced
FROM found
