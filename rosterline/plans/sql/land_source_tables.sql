SELECT 'ofndr' AS table_name, count(*) AS row_count, 3 AS column_count FROM ofndr
UNION ALL
SELECT 'ofndr_dob' AS table_name, count(*) AS row_count, 4 AS column_count FROM ofndr_dob
UNION ALL
SELECT 'body_loc_cd' AS table_name, count(*) AS row_count, 3 AS column_count FROM body_loc_cd
UNION ALL
SELECT 'ofndr_loc_hist' AS table_name, count(*) AS row_count, 5 AS column_count FROM ofndr_loc_hist
UNION ALL
SELECT 'ofndr_lgl_stat' AS table_name, count(*) AS row_count, 4 AS column_count FROM ofndr_lgl_stat
UNION ALL
SELECT 'prsn_rlse' AS table_name, count(*) AS row_count, 3 AS column_count FROM prsn_rlse
UNION ALL
SELECT 'ad_seg_typ' AS table_name, count(*) AS row_count, 7 AS column_count FROM ad_seg_typ
UNION ALL
SELECT 'dio_ofndr_bed' AS table_name, count(*) AS row_count, 7 AS column_count FROM dio_ofndr_bed
UNION ALL
SELECT 'parole_elig_dt' AS table_name, count(*) AS row_count, 5 AS column_count FROM parole_elig_dt
UNION ALL
SELECT 'ofndr_clfn' AS table_name, count(*) AS row_count, 6 AS column_count FROM ofndr_clfn
UNION ALL
SELECT 'dcpln_case' AS table_name, count(*) AS row_count, 6 AS column_count FROM dcpln_case
UNION ALL
SELECT 'wrk_prog_assign' AS table_name, count(*) AS row_count, 16 AS column_count FROM wrk_prog_assign
