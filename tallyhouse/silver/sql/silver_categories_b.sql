-- The category list with every column trimmed.
SELECT trim(COLUMNS(*), ' ') FROM erp_px_cat_g1v2
