SELECT ofndr_num, body_loc_cd, assgn_dt, end_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY ofndr_num
                                 ORDER BY assgn_dt DESC, end_dt IS NULL DESC, end_dt DESC, body_loc_cd DESC NULLS LAST) AS rn
    FROM ofndr_loc_hist) WHERE rn = 1
