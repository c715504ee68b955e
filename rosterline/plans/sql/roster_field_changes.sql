WITH both_reports AS (
    SELECT 'before' AS side, * FROM ({previous_report})
    UNION ALL SELECT 'after', * FROM ({current_report})
),
long AS (
    UNPIVOT (SELECT side, ofndr_num, coalesce(body_loc_desc, chr(1)) AS body_loc_desc, coalesce(lgl_stat_cd, chr(1)) AS lgl_stat_cd,
                    coalesce(ad_seg, chr(1)) AS ad_seg, coalesce(bed_assign, chr(1)) AS bed_assign,
                    coalesce(CAST(furlough_date AS VARCHAR), chr(1)) AS furlough_date,
                    coalesce(custody_level, chr(1)) AS custody_level, coalesce(employed, chr(1)) AS employed FROM both_reports)
    ON body_loc_desc, lgl_stat_cd, ad_seg, bed_assign, furlough_date, custody_level, employed INTO NAME field VALUE v
),
lists AS (
    SELECT ofndr_num, field,
           coalesce(list_sort(list(DISTINCT v) FILTER (WHERE side = 'before' AND v <> chr(1))), []) AS "before",
           coalesce(list_sort(list(DISTINCT v) FILTER (WHERE side = 'after' AND v <> chr(1))), []) AS "after"
    FROM long GROUP BY ofndr_num, field HAVING count(DISTINCT side) = 2
)
SELECT * FROM lists WHERE "before" <> "after"
