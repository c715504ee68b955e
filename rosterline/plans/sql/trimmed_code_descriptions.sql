SELECT 'ad_seg_typ_desc' AS source, trim(ad_seg_typ_desc) AS value, count(*) AS row_count FROM ad_seg_typ WHERE ad_seg_typ_desc IS NOT NULL GROUP BY trim(ad_seg_typ_desc)
UNION ALL
SELECT 'clfn_cstdy_title' AS source, trim(clfn_cstdy_title) AS value, count(*) AS row_count FROM ofndr_clfn WHERE clfn_cstdy_title IS NOT NULL GROUP BY trim(clfn_cstdy_title)
UNION ALL
SELECT 'p_house_sctn_name' AS source, trim(p_house_sctn_name) AS value, count(*) AS row_count FROM dio_ofndr_bed WHERE p_house_sctn_name IS NOT NULL GROUP BY trim(p_house_sctn_name)
