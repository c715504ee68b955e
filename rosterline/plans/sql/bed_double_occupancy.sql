SELECT bed_id, count(DISTINCT ofndr_num) AS occupants FROM dio_ofndr_bed
WHERE strt_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date})) GROUP BY bed_id HAVING count(DISTINCT ofndr_num) >= 2
