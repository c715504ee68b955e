WITH t AS (
    SELECT 'ofndr' AS table_name, 'null_key' AS check_name,
           (SELECT count(*) FROM ofndr WHERE ofndr_num IS NULL) AS violations, (SELECT count(*) FROM ofndr) AS rows_checked
    UNION ALL SELECT 'ofndr', 'repeated_row', (SELECT count(*) FROM ofndr) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ofndr)), (SELECT count(*) FROM ofndr)
    UNION ALL SELECT 'ofndr_dob', 'null_key', (SELECT count(*) FROM ofndr_dob WHERE name_id IS NULL), (SELECT count(*) FROM ofndr_dob)
    UNION ALL SELECT 'ofndr_dob', 'repeated_row', (SELECT count(*) FROM ofndr_dob) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ofndr_dob)), (SELECT count(*) FROM ofndr_dob)
    UNION ALL SELECT 'ofndr_dob', 'unknown_person', (SELECT count(*) FROM ofndr_dob WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM ofndr_dob)
    UNION ALL SELECT 'body_loc_cd', 'null_key', (SELECT count(*) FROM body_loc_cd WHERE body_loc_cd IS NULL), (SELECT count(*) FROM body_loc_cd)
    UNION ALL SELECT 'body_loc_cd', 'repeated_row', (SELECT count(*) FROM body_loc_cd) - (SELECT count(*) FROM (SELECT DISTINCT * FROM body_loc_cd)), (SELECT count(*) FROM body_loc_cd)
    UNION ALL SELECT 'ofndr_loc_hist', 'null_key', (SELECT count(*) FROM ofndr_loc_hist WHERE ofndr_num IS NULL), (SELECT count(*) FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_loc_hist', 'repeated_row', (SELECT count(*) FROM ofndr_loc_hist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ofndr_loc_hist)), (SELECT count(*) FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_loc_hist', 'end_before_start', (SELECT count(*) FROM ofndr_loc_hist WHERE end_dt < assgn_dt), (SELECT count(*) FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_loc_hist', 'unknown_person', (SELECT count(*) FROM ofndr_loc_hist WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_loc_hist', 'unknown_location', (SELECT count(*) FROM ofndr_loc_hist WHERE body_loc_cd IS NOT NULL AND body_loc_cd NOT IN (SELECT body_loc_cd FROM body_loc_cd)), (SELECT count(*) FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_lgl_stat', 'null_key', (SELECT count(*) FROM ofndr_lgl_stat WHERE ofndr_num IS NULL), (SELECT count(*) FROM ofndr_lgl_stat)
    UNION ALL SELECT 'ofndr_lgl_stat', 'repeated_row', (SELECT count(*) FROM ofndr_lgl_stat) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ofndr_lgl_stat)), (SELECT count(*) FROM ofndr_lgl_stat)
    UNION ALL SELECT 'ofndr_lgl_stat', 'end_before_start', (SELECT count(*) FROM ofndr_lgl_stat WHERE stat_end_dt < stat_beg_dt), (SELECT count(*) FROM ofndr_lgl_stat)
    UNION ALL SELECT 'ofndr_lgl_stat', 'unknown_person', (SELECT count(*) FROM ofndr_lgl_stat WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM ofndr_lgl_stat)
    UNION ALL SELECT 'prsn_rlse', 'null_key', (SELECT count(*) FROM prsn_rlse WHERE ofndr_num IS NULL), (SELECT count(*) FROM prsn_rlse)
    UNION ALL SELECT 'prsn_rlse', 'repeated_row', (SELECT count(*) FROM prsn_rlse) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prsn_rlse)), (SELECT count(*) FROM prsn_rlse)
    UNION ALL SELECT 'prsn_rlse', 'unknown_person', (SELECT count(*) FROM prsn_rlse WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM prsn_rlse)
    UNION ALL SELECT 'ad_seg_typ', 'null_key', (SELECT count(*) FROM ad_seg_typ WHERE ad_seg_id IS NULL), (SELECT count(*) FROM ad_seg_typ)
    UNION ALL SELECT 'ad_seg_typ', 'repeated_row', (SELECT count(*) FROM ad_seg_typ) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_seg_typ)), (SELECT count(*) FROM ad_seg_typ)
    UNION ALL SELECT 'ad_seg_typ', 'end_before_start', (SELECT count(*) FROM ad_seg_typ WHERE end_dt < begin_dt), (SELECT count(*) FROM ad_seg_typ)
    UNION ALL SELECT 'ad_seg_typ', 'unknown_person', (SELECT count(*) FROM ad_seg_typ WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM ad_seg_typ)
    UNION ALL SELECT 'dio_ofndr_bed', 'null_key', (SELECT count(*) FROM dio_ofndr_bed WHERE ofndr_num IS NULL), (SELECT count(*) FROM dio_ofndr_bed)
    UNION ALL SELECT 'dio_ofndr_bed', 'repeated_row', (SELECT count(*) FROM dio_ofndr_bed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dio_ofndr_bed)), (SELECT count(*) FROM dio_ofndr_bed)
    UNION ALL SELECT 'dio_ofndr_bed', 'end_before_start', (SELECT count(*) FROM dio_ofndr_bed WHERE end_dt < strt_dt), (SELECT count(*) FROM dio_ofndr_bed)
    UNION ALL SELECT 'dio_ofndr_bed', 'unknown_person', (SELECT count(*) FROM dio_ofndr_bed WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM dio_ofndr_bed)
    UNION ALL SELECT 'parole_elig_dt', 'null_key', (SELECT count(*) FROM parole_elig_dt WHERE parole_elig_tracking_id IS NULL), (SELECT count(*) FROM parole_elig_dt)
    UNION ALL SELECT 'parole_elig_dt', 'repeated_row', (SELECT count(*) FROM parole_elig_dt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parole_elig_dt)), (SELECT count(*) FROM parole_elig_dt)
    UNION ALL SELECT 'parole_elig_dt', 'unknown_person', (SELECT count(*) FROM parole_elig_dt WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM parole_elig_dt)
    UNION ALL SELECT 'ofndr_clfn', 'null_key', (SELECT count(*) FROM ofndr_clfn WHERE ofndr_num IS NULL), (SELECT count(*) FROM ofndr_clfn)
    UNION ALL SELECT 'ofndr_clfn', 'repeated_row', (SELECT count(*) FROM ofndr_clfn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ofndr_clfn)), (SELECT count(*) FROM ofndr_clfn)
    UNION ALL SELECT 'ofndr_clfn', 'end_before_start', (SELECT count(*) FROM ofndr_clfn WHERE end_dt < effective_date), (SELECT count(*) FROM ofndr_clfn)
    UNION ALL SELECT 'ofndr_clfn', 'unknown_person', (SELECT count(*) FROM ofndr_clfn WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM ofndr_clfn)
    UNION ALL SELECT 'dcpln_case', 'null_key', (SELECT count(*) FROM dcpln_case WHERE dcpln_case_id IS NULL), (SELECT count(*) FROM dcpln_case)
    UNION ALL SELECT 'dcpln_case', 'repeated_row', (SELECT count(*) FROM dcpln_case) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dcpln_case)), (SELECT count(*) FROM dcpln_case)
    UNION ALL SELECT 'dcpln_case', 'unknown_person', (SELECT count(*) FROM dcpln_case WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM dcpln_case)
    UNION ALL SELECT 'wrk_prog_assign', 'null_key', (SELECT count(*) FROM wrk_prog_assign WHERE ofndr_num IS NULL), (SELECT count(*) FROM wrk_prog_assign)
    UNION ALL SELECT 'wrk_prog_assign', 'repeated_row', (SELECT count(*) FROM wrk_prog_assign) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wrk_prog_assign)), (SELECT count(*) FROM wrk_prog_assign)
    UNION ALL SELECT 'wrk_prog_assign', 'end_before_start', (SELECT count(*) FROM wrk_prog_assign WHERE end_dt < wrk_prog_strt_dt), (SELECT count(*) FROM wrk_prog_assign)
    UNION ALL SELECT 'wrk_prog_assign', 'unknown_person', (SELECT count(*) FROM wrk_prog_assign WHERE ofndr_num IS NOT NULL AND ofndr_num NOT IN (SELECT ofndr_num FROM ofndr)), (SELECT count(*) FROM wrk_prog_assign)
)
SELECT * FROM t
