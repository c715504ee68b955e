WITH {population_ctes},
{report_ctes}
SELECT r.ofndr_num, f.facility, r.parole_date, CAST(r.parole_date - {report_date} AS INTEGER) AS days_left
FROM parole r JOIN (SELECT ofndr_num, min(body_loc_desc) AS facility FROM population GROUP BY ofndr_num) f
  ON f.ofndr_num = r.ofndr_num
WHERE r.parole_date > {report_date} AND r.parole_date <= {report_date} + INTERVAL 180 DAY
