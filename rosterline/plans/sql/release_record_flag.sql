SELECT o.ofndr_num,
       EXISTS (SELECT 1 FROM prsn_rlse r WHERE r.ofndr_num = o.ofndr_num) AS has_release,
       EXISTS (SELECT 1 FROM prsn_rlse r WHERE r.ofndr_num = o.ofndr_num AND r.rlse_tm IS NULL) AS has_projected
FROM ofndr o
