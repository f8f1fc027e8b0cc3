-- Per identity group, the known value of each attribute that the newest record offers.
WITH offers AS (
    SELECT master_id, group_size, coalesce(cst_create_date, DATE 'infinity') AS day,
           trim(cst_firstname, ' ') AS given, trim(cst_lastname, ' ') AS family,
           MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))] AS status,
           MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))] AS sex,
           gen, bdate, cntry
    FROM crm_cust_info
    JOIN customer_identity_groups USING (cst_id)
    LEFT JOIN silver_demographics_a ON silver_demographics_a.cid = cst_key
    LEFT JOIN silver_locations_a ON silver_locations_a.cid = cst_key
)
SELECT master_id, group_size,
       first(given ORDER BY day DESC, given) FILTER (given <> '') AS first_name,
       first(family ORDER BY day DESC, family) FILTER (family <> '') AS last_name,
       coalesce(first(status ORDER BY day DESC, status) FILTER (status <> ''), 'Unknown')
           AS marital_status,
       coalesce(first(sex ORDER BY day DESC, sex) FILTER (sex <> ''),
                first(gen ORDER BY day DESC, gen) FILTER (gen <> 'Unknown'), 'Unknown') AS gender,
       first(bdate ORDER BY day DESC, bdate) FILTER (bdate IS NOT NULL) AS birth_date,
       first(cntry ORDER BY day DESC, cntry) FILTER (cntry NOT IN ('', 'Unknown')) AS country
FROM offers GROUP BY ALL
