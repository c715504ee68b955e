WITH {population_ctes},
{facility_ctes},
held AS (SELECT body_loc_desc AS facility, count(DISTINCT ofndr_num) AS people FROM population GROUP BY 1),
beds AS (
    SELECT f.facility, count(*) AS beds, CAST(sum(b.bed_cpcty) AS BIGINT) AS capacity
    FROM dio_bed b JOIN facilities f ON f.body_loc_cd = b.body_loc_cd WHERE b.bed_cpcty > 0 GROUP BY 1
),
names AS (SELECT facility FROM held UNION SELECT facility FROM beds)
SELECT n.facility, coalesce(h.people, 0) AS people, coalesce(b.beds, 0) AS beds, coalesce(b.capacity, 0) AS capacity,
       coalesce(h.people, 0) / nullif(b.capacity, 0) AS occupancy
FROM names n
LEFT JOIN held h ON h.facility IS NOT DISTINCT FROM n.facility
LEFT JOIN beds b ON b.facility IS NOT DISTINCT FROM n.facility
