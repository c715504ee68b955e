WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, wrk_slot_id, wrk_prog_strt_dt, end_dt, scrn_dt, scrn_dcsn_cd, exit_typ_cd, pay_rate, wrk_loc_desc,
       job_title_desc, updt_usr_id, updt_dt, max_hr_wk, dtl_cmt, adhoc_pay_rate
FROM (SELECT *, row_number() OVER (PARTITION BY ofndr_num ORDER BY wrk_prog_strt_dt DESC, wrk_slot_id,
             end_dt NULLS LAST, scrn_dt NULLS LAST, scrn_dcsn_cd NULLS LAST, exit_typ_cd NULLS LAST,
             pay_rate NULLS LAST, wrk_loc_desc NULLS LAST, job_title_desc NULLS LAST, updt_usr_id NULLS LAST,
             updt_dt NULLS LAST, max_hr_wk NULLS LAST, dtl_cmt NULLS LAST, adhoc_pay_rate NULLS LAST) AS rn
      FROM active_jobs) WHERE rn = 1
