WITH {population_ctes},
{report_ctes}
SELECT r.ofndr_num, f.facility, r.release, CAST(r.release - {report_date} AS INTEGER) AS days_left
FROM release r JOIN (SELECT ofndr_num, min(body_loc_desc) AS facility FROM population GROUP BY ofndr_num) f
  ON f.ofndr_num = r.ofndr_num
WHERE r.release > {report_date} AND r.release <= {report_date} + INTERVAL 90 DAY
