-- Shared CTEs: at every date on which anything changes, the one row that holds; then runs of equal codes.
raw AS (
    SELECT 'ofndr_loc_hist' AS table_name, ofndr_num, assgn_dt AS s, end_dt AS e, CAST(body_loc_cd AS VARCHAR) AS code
    FROM ofndr_loc_hist
    UNION ALL SELECT 'ofndr_lgl_stat', ofndr_num, stat_beg_dt, stat_end_dt, lgl_stat_cd FROM ofndr_lgl_stat
    UNION ALL SELECT 'ofndr_clfn', ofndr_num, effective_date, end_dt, CAST(base_cstdy_lvl_cd AS VARCHAR) FROM ofndr_clfn
    UNION ALL SELECT 'dio_ofndr_bed', ofndr_num, strt_dt, end_dt, CAST(bed_id AS VARCHAR) FROM dio_ofndr_bed
),
valid AS (SELECT DISTINCT * FROM raw WHERE e IS NULL OR e > s),
closed AS (
    SELECT table_name, ofndr_num, s, code, coalesce(e, (
        SELECT min(n.s) FROM valid n WHERE n.table_name = v.table_name AND n.ofndr_num = v.ofndr_num AND n.s > v.s),
        DATE '9999-12-31') AS e
    FROM valid v
),
dates AS (SELECT DISTINCT table_name, ofndr_num, unnest([s, e]) AS d FROM closed),
winners AS (
    SELECT d.table_name, d.ofndr_num, d.d, c.code FROM dates d
    JOIN closed c ON c.table_name = d.table_name AND c.ofndr_num = d.ofndr_num AND c.s <= d.d AND c.e > d.d
    QUALIFY row_number() OVER (PARTITION BY d.table_name, d.ofndr_num, d.d ORDER BY c.s DESC, c.e DESC, c.code DESC NULLS LAST) = 1
),
steps AS (
    SELECT d.table_name, d.ofndr_num, d.d, w.d IS NOT NULL AS held, w.code,
           lead(d.d) OVER (PARTITION BY d.table_name, d.ofndr_num ORDER BY d.d) AS until
    FROM dates d LEFT JOIN winners w ON w.table_name = d.table_name AND w.ofndr_num = d.ofndr_num AND w.d = d.d
),
marked AS (
    SELECT *, coalesce(held = lag(held) OVER p AND code IS NOT DISTINCT FROM lag(code) OVER p, false) AS same
    FROM steps WINDOW p AS (PARTITION BY table_name, ofndr_num ORDER BY d)
),
runs AS (
    SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY table_name, ofndr_num ORDER BY d) AS run FROM marked
),
periods AS (
    SELECT table_name, ofndr_num, min(d) AS start_dt, nullif(max(until), DATE '9999-12-31') AS end_dt, any_value(code) AS code
    FROM runs WHERE held GROUP BY table_name, ofndr_num, run
)
