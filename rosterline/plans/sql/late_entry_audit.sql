SELECT ofndr_num, body_loc_cd, assgn_dt, updt_ts,
       CAST(CAST(timezone('UTC', updt_ts) AS DATE) - {report_date} AS INTEGER) AS days_late
FROM ofndr_loc_hist
WHERE assgn_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date})) AND CAST(timezone('UTC', updt_ts) AS DATE) > {report_date}
