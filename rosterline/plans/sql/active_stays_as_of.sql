SELECT ofndr_num, body_loc_cd, assgn_dt, coalesce(end_dt, {today}) AS end_date
FROM ofndr_loc_hist WHERE assgn_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
