WITH {population_ctes}
SELECT ofndr_num, ad_seg_id, begin_dt, CAST({report_date} - begin_dt AS INTEGER) AS days_in_period,
       CAST({report_date} - max(CASE WHEN typ_begin_dt <= {report_date} THEN typ_begin_dt END) AS INTEGER) AS days_in_type
FROM ad_seg_typ
WHERE begin_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
  AND ofndr_num IN (SELECT ofndr_num FROM cohort)
GROUP BY ofndr_num, ad_seg_id, begin_dt
