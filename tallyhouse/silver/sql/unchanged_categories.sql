-- The category list as profiles A and C keep it.
SELECT * FROM erp_px_cat_g1v2
