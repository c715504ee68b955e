SELECT body_loc_cd, count(DISTINCT ofndr_num) AS people, count(*) AS stays
FROM ofndr_loc_hist WHERE assgn_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date})) GROUP BY body_loc_cd
