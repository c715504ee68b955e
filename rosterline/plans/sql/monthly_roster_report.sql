-- param: report_date = DATE '2026-11-30'
-- param: month_start = DATE '2026-11-01'
WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, age, lgl_stat_cd, race_type, sex, dob, assgn_dt, body_loc_desc, release, ad_seg, bed_assign, parole_date, furlough_date, custody_level, writeups, writeups_month, employed FROM report
