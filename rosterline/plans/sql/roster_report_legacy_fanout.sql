WITH {population_ctes},
{report_ctes},
row_counts AS (
    SELECT x.ofndr_num, count(*) AS writeups,
           count(*) FILTER (WHERE c.filing_dt >= {month_start}) AS writeups_month
    FROM enriched x JOIN dcpln_case c
      ON c.ofndr_num = x.ofndr_num AND c.filing_dt >= x.assgn_dt AND c.filing_dt <= {report_date}
    GROUP BY x.ofndr_num
),
per_person AS (SELECT ofndr_num, count(*) AS n FROM enriched GROUP BY ofndr_num)
SELECT x.ofndr_num, x.age, x.lgl_stat_cd, x.race_type, x.sex, x.dob, x.assgn_dt, x.body_loc_desc, x.release,
       coalesce(x.ad_seg, '') AS ad_seg, x.bed_assign, x.parole_date, x.furlough_date, x.custody_level,
       coalesce(w.writeups, 0) AS writeups, coalesce(w.writeups_month, 0) AS writeups_month,
       coalesce(e.employed, 'No') AS employed
FROM enriched x
JOIN per_person n ON n.ofndr_num = x.ofndr_num
CROSS JOIN LATERAL (SELECT * FROM range(n.n)) copies
LEFT JOIN row_counts w ON w.ofndr_num = x.ofndr_num
LEFT JOIN employment e ON e.ofndr_num = x.ofndr_num
