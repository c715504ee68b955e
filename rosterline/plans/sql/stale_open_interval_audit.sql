SELECT 'ofndr_loc_hist' AS table_name, r.ofndr_num, r.assgn_dt AS start_dt,
       (SELECT min(x.assgn_dt) FROM ofndr_loc_hist x WHERE x.ofndr_num = r.ofndr_num AND x.assgn_dt > r.assgn_dt) AS next_start
FROM (SELECT DISTINCT * FROM ofndr_loc_hist) r
WHERE r.end_dt IS NULL AND EXISTS (SELECT 1 FROM ofndr_loc_hist x WHERE x.ofndr_num = r.ofndr_num AND x.assgn_dt > r.assgn_dt)
UNION ALL
SELECT 'ofndr_lgl_stat' AS table_name, r.ofndr_num, r.stat_beg_dt AS start_dt,
       (SELECT min(x.stat_beg_dt) FROM ofndr_lgl_stat x WHERE x.ofndr_num = r.ofndr_num AND x.stat_beg_dt > r.stat_beg_dt) AS next_start
FROM (SELECT DISTINCT * FROM ofndr_lgl_stat) r
WHERE r.stat_end_dt IS NULL AND EXISTS (SELECT 1 FROM ofndr_lgl_stat x WHERE x.ofndr_num = r.ofndr_num AND x.stat_beg_dt > r.stat_beg_dt)
UNION ALL
SELECT 'dio_ofndr_bed' AS table_name, r.ofndr_num, r.strt_dt AS start_dt,
       (SELECT min(x.strt_dt) FROM dio_ofndr_bed x WHERE x.ofndr_num = r.ofndr_num AND x.strt_dt > r.strt_dt) AS next_start
FROM (SELECT DISTINCT * FROM dio_ofndr_bed) r
WHERE r.end_dt IS NULL AND EXISTS (SELECT 1 FROM dio_ofndr_bed x WHERE x.ofndr_num = r.ofndr_num AND x.strt_dt > r.strt_dt)
UNION ALL
SELECT 'ofndr_clfn' AS table_name, r.ofndr_num, r.effective_date AS start_dt,
       (SELECT min(x.effective_date) FROM ofndr_clfn x WHERE x.ofndr_num = r.ofndr_num AND x.effective_date > r.effective_date) AS next_start
FROM (SELECT DISTINCT * FROM ofndr_clfn) r
WHERE r.end_dt IS NULL AND EXISTS (SELECT 1 FROM ofndr_clfn x WHERE x.ofndr_num = r.ofndr_num AND x.effective_date > r.effective_date)
