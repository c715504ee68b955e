SELECT DISTINCT * FROM ofndr_loc_hist
