SELECT o.ofndr_num,
       (SELECT count(*) FROM ofndr_loc_hist h WHERE h.ofndr_num = o.ofndr_num) AS stays,
       (SELECT count(*) FROM dcpln_case c WHERE c.ofndr_num = o.ofndr_num) AS cases,
       (SELECT count(*) FROM dcpln_case c WHERE c.ofndr_num = o.ofndr_num
          AND c.filing_dt >= {month_start} AND c.filing_dt <= {report_date}) AS cases_month
FROM ofndr o
