WITH stays AS (
    SELECT DISTINCT ofndr_num, assgn_dt AS s, coalesce(end_dt, DATE '9999-12-31') AS e FROM ofndr_loc_hist h
    WHERE (end_dt IS NULL OR end_dt > assgn_dt)
      AND NOT EXISTS (SELECT 1 FROM body_loc_cd b WHERE b.loc_typ_cd = 'P' AND b.body_loc_cd = h.body_loc_cd)
),
starts AS (
    SELECT DISTINCT ofndr_num, s FROM stays a WHERE NOT EXISTS (
        SELECT 1 FROM stays b WHERE b.ofndr_num = a.ofndr_num AND b.s < a.s AND b.e >= a.s)
),
spans AS (SELECT ofndr_num, s, lead(s) OVER (PARTITION BY ofndr_num ORDER BY s) AS back FROM starts),
episodes AS (
    SELECT p.ofndr_num, p.back, max(x.e) AS e FROM spans p
    JOIN stays x ON x.ofndr_num = p.ofndr_num AND x.s >= p.s AND (p.back IS NULL OR x.s < p.back)
    GROUP BY p.ofndr_num, p.s, p.back
),
releases AS (
    SELECT year(e) AS release_year, coalesce(back <= {today}, false) AS returned, least(coalesce(back, {today}), {today}) - e AS days
    FROM episodes WHERE e <= {today}
),
steps AS (
    SELECT r.release_year, r.days, count(*) AS returned,
           (SELECT count(*) FROM releases a WHERE a.release_year = r.release_year AND a.days >= r.days) AS at_risk
    FROM releases r WHERE r.returned GROUP BY r.release_year, r.days
)
SELECT release_year, days, at_risk, returned, product(1 - returned / at_risk) OVER (PARTITION BY release_year ORDER BY days) AS still_out
FROM steps
