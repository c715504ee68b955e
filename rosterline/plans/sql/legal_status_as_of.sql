SELECT o.ofndr_num, s.lgl_stat_cd, s.stat_beg_dt
FROM ofndr o LEFT JOIN (SELECT * FROM ofndr_lgl_stat WHERE stat_beg_dt <= {report_date} AND (stat_end_dt > {report_date} OR (stat_end_dt IS NULL AND {today} > {report_date}))) s
  ON s.ofndr_num = o.ofndr_num
