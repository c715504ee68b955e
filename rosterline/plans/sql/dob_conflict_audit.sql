SELECT ofndr_num, count(DISTINCT dob) AS distinct_dobs,
       count(DISTINCT CASE WHEN dob_typ_cd = 'D' THEN dob END) AS verified_dobs,
       min(dob) AS earliest_dob, max(dob) AS latest_dob
FROM ofndr_dob WHERE dob IS NOT NULL GROUP BY ofndr_num HAVING count(DISTINCT dob) >= 2
