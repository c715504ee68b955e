WITH {repaired_ctes},
points AS (
    SELECT DISTINCT ofndr_num, unnest([start_dt, coalesce(end_dt, DATE '9999-12-31')]) AS d FROM periods
    WHERE table_name <> 'dio_ofndr_bed'
),
sides AS (
    SELECT p.ofndr_num, p.d, lead(p.d) OVER (PARTITION BY p.ofndr_num ORDER BY p.d) AS until, l.ofndr_num IS NOT NULL AS held,
           l.code AS loc, s.code AS stat, c.code AS lvl
    FROM points p
    LEFT JOIN periods l ON l.table_name = 'ofndr_loc_hist' AND l.ofndr_num = p.ofndr_num AND l.start_dt <= p.d
                       AND p.d < coalesce(l.end_dt, DATE '9999-12-31')
    LEFT JOIN periods s ON s.table_name = 'ofndr_lgl_stat' AND s.ofndr_num = p.ofndr_num AND s.start_dt <= p.d
                       AND p.d < coalesce(s.end_dt, DATE '9999-12-31')
    LEFT JOIN periods c ON c.table_name = 'ofndr_clfn' AND c.ofndr_num = p.ofndr_num AND c.start_dt <= p.d
                       AND p.d < coalesce(c.end_dt, DATE '9999-12-31')
),
changed AS (
    SELECT *, coalesce(row(held, loc, stat, lvl) IS NOT DISTINCT FROM lag(row(held, loc, stat, lvl)) OVER (
        PARTITION BY ofndr_num ORDER BY d), false) AS unchanged
    FROM sides
),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT unchanged) OVER (PARTITION BY ofndr_num ORDER BY d) AS n FROM changed)
SELECT ofndr_num, min(d) AS start_dt, nullif(max(until), DATE '9999-12-31') AS end_dt, CAST(any_value(loc) AS BIGINT) AS body_loc_cd,
       any_value(stat) AS lgl_stat_cd, CAST(any_value(lvl) AS BIGINT) AS base_cstdy_lvl_cd
FROM numbered WHERE held GROUP BY ofndr_num, n
