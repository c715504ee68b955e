SELECT DISTINCT * FROM (
    SELECT ofndr_num, 'location' AS source, assgn_dt AS start_dt, end_dt, CAST(body_loc_cd AS VARCHAR) AS code FROM ofndr_loc_hist
    UNION ALL SELECT ofndr_num, 'legal_status', stat_beg_dt, stat_end_dt, lgl_stat_cd FROM ofndr_lgl_stat
    UNION ALL SELECT ofndr_num, 'segregation', begin_dt, end_dt, CAST(ad_seg_id AS VARCHAR) FROM ad_seg_typ
    UNION ALL SELECT ofndr_num, 'bed', strt_dt, end_dt, CAST(bed_id AS VARCHAR) FROM dio_ofndr_bed
    UNION ALL SELECT ofndr_num, 'custody', effective_date, end_dt, CAST(base_cstdy_lvl_cd AS VARCHAR) FROM ofndr_clfn
    UNION ALL SELECT ofndr_num, 'job', wrk_prog_strt_dt, end_dt, CAST(wrk_slot_id AS VARCHAR) FROM wrk_prog_assign)
