WITH s AS (SELECT DISTINCT ofndr_num, assgn_dt, end_dt, body_loc_cd FROM ofndr_loc_hist WHERE body_loc_cd IS NOT NULL),
o AS (SELECT *, lag(body_loc_cd) OVER (PARTITION BY ofndr_num ORDER BY assgn_dt, end_dt NULLS LAST, body_loc_cd) AS from_loc FROM s)
SELECT date_trunc('month', assgn_dt)::DATE AS month_start, from_loc, body_loc_cd AS to_loc, count(*) AS moves
FROM o WHERE from_loc IS NOT NULL AND from_loc <> body_loc_cd
GROUP BY 1, 2, 3
