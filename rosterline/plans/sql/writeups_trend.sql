SELECT date_trunc('month', c.filing_dt)::DATE AS month_start, s.body_loc_cd, count(*) AS cases
FROM (SELECT DISTINCT * FROM dcpln_case) c
JOIN (SELECT DISTINCT * FROM ofndr_loc_hist) s
  ON s.ofndr_num = c.ofndr_num AND s.assgn_dt <= c.filing_dt
 AND (s.end_dt > c.filing_dt OR (s.end_dt IS NULL AND {today} > c.filing_dt))
GROUP BY 1, 2
