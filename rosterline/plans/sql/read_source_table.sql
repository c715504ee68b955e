SELECT * FROM ofndr_loc_hist
