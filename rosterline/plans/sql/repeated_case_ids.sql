SELECT dcpln_case_id, count(*) AS occurrences FROM dcpln_case GROUP BY dcpln_case_id HAVING count(*) > 1
