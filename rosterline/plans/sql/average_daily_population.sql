-- Counted day by day.
WITH {facility_ctes},
days AS (SELECT CAST(d AS DATE) AS d FROM range(date_trunc('month', {first_month_end}), {last_month_end} + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
daily AS (
    SELECT d.d, f.facility, count(DISTINCT h.ofndr_num) AS people
    FROM days d JOIN ofndr_loc_hist h ON h.assgn_dt <= d.d AND coalesce(h.end_dt, {today}) > d.d
    JOIN facilities f ON f.body_loc_cd = h.body_loc_cd
    WHERE h.ofndr_num IN (SELECT ofndr_num FROM ofndr) AND h.ofndr_num IN (SELECT ofndr_num FROM ofndr_dob)
    GROUP BY d.d, f.facility
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, facility, CAST(sum(people) AS BIGINT) AS person_days,
       sum(people) / day(last_day(min(d))) AS average_people, max(people) AS peak_people
FROM daily GROUP BY 1, 2
