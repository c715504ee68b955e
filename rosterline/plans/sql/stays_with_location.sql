SELECT h.ofndr_num, h.body_loc_cd, h.assgn_dt, h.end_dt, b.body_loc_desc, b.loc_typ_cd
FROM ofndr_loc_hist h JOIN body_loc_cd b ON b.body_loc_cd = h.body_loc_cd
