SELECT 'ofndr_loc_hist' AS table_name, count(DISTINCT a.ofndr_num) AS people, count(a.ofndr_num) AS pairs
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_loc_hist) WHERE end_dt IS NULL OR end_dt > assgn_dt) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_loc_hist) WHERE end_dt IS NULL OR end_dt > assgn_dt) b
  ON a.ofndr_num = b.ofndr_num AND a.rid < b.rid
 AND a.assgn_dt < coalesce(b.end_dt, DATE '9999-12-31') AND b.assgn_dt < coalesce(a.end_dt, DATE '9999-12-31')
UNION ALL
SELECT 'ofndr_lgl_stat' AS table_name, count(DISTINCT a.ofndr_num) AS people, count(a.ofndr_num) AS pairs
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_lgl_stat) WHERE stat_end_dt IS NULL OR stat_end_dt > stat_beg_dt) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_lgl_stat) WHERE stat_end_dt IS NULL OR stat_end_dt > stat_beg_dt) b
  ON a.ofndr_num = b.ofndr_num AND a.rid < b.rid
 AND a.stat_beg_dt < coalesce(b.stat_end_dt, DATE '9999-12-31') AND b.stat_beg_dt < coalesce(a.stat_end_dt, DATE '9999-12-31')
UNION ALL
SELECT 'dio_ofndr_bed' AS table_name, count(DISTINCT a.ofndr_num) AS people, count(a.ofndr_num) AS pairs
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM dio_ofndr_bed) WHERE end_dt IS NULL OR end_dt > strt_dt) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM dio_ofndr_bed) WHERE end_dt IS NULL OR end_dt > strt_dt) b
  ON a.ofndr_num = b.ofndr_num AND a.rid < b.rid
 AND a.strt_dt < coalesce(b.end_dt, DATE '9999-12-31') AND b.strt_dt < coalesce(a.end_dt, DATE '9999-12-31')
UNION ALL
SELECT 'ofndr_clfn' AS table_name, count(DISTINCT a.ofndr_num) AS people, count(a.ofndr_num) AS pairs
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_clfn) WHERE end_dt IS NULL OR end_dt > effective_date) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM ofndr_clfn) WHERE end_dt IS NULL OR end_dt > effective_date) b
  ON a.ofndr_num = b.ofndr_num AND a.rid < b.rid
 AND a.effective_date < coalesce(b.end_dt, DATE '9999-12-31') AND b.effective_date < coalesce(a.end_dt, DATE '9999-12-31')
UNION ALL
SELECT 'wrk_prog_assign' AS table_name, count(DISTINCT a.ofndr_num) AS people, count(a.ofndr_num) AS pairs
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM wrk_prog_assign) WHERE end_dt IS NULL OR end_dt > wrk_prog_strt_dt) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM wrk_prog_assign) WHERE end_dt IS NULL OR end_dt > wrk_prog_strt_dt) b
  ON a.ofndr_num = b.ofndr_num AND a.rid < b.rid
 AND a.wrk_prog_strt_dt < coalesce(b.end_dt, DATE '9999-12-31') AND b.wrk_prog_strt_dt < coalesce(a.end_dt, DATE '9999-12-31')
