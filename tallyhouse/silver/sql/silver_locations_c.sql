-- ERP locations with raw ids and standard country names. A null country stays null.
SELECT cid,
       if(regexp_full_match(upper(cntry), ' *(US|USA|UNITED STATES) *'),
          'United States',
          coalesce(MAP {'DE': 'Germany', '': 'Unknown'}[trim(cntry, ' ')], cntry)) AS cntry
FROM erp_loc_a101
