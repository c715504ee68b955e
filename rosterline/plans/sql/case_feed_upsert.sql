SELECT dcpln_case_id, ofndr_num, filing_dt, infrctn_cd, case_narr, updt_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY dcpln_case_id ORDER BY updt_ts DESC) AS rn FROM dcpln_case) WHERE rn = 1
