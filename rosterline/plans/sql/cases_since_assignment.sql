SELECT s.ofndr_num, s.assgn_dt, s.body_loc_cd, c.dcpln_case_id, c.filing_dt,
       c.filing_dt >= {month_start} AS in_month
FROM (SELECT * FROM ofndr_loc_hist WHERE assgn_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))) s
JOIN dcpln_case c ON c.ofndr_num = s.ofndr_num AND c.filing_dt >= s.assgn_dt AND c.filing_dt <= {report_date}
