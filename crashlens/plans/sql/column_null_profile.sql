-- NULLs, exact NA texts and blank texts per column of every crash table.
SELECT 'units' AS table_name, 'crash_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE crash_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'unit_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE unit_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'unit_desc_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE unit_desc_id IS NULL) AS null_count, count(*) FILTER (WHERE unit_desc_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(unit_desc_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'vin' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vin IS NULL) AS null_count, count(*) FILTER (WHERE vin = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(vin, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_mod_year' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_mod_year IS NULL) AS null_count, count(*) FILTER (WHERE veh_mod_year = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_mod_year, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_make_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_make_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_make_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_make_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_mod_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_mod_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_mod_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_mod_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_body_styl_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_body_styl_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_body_styl_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_body_styl_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_color_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_color_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_color_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_color_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_lic_state_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_lic_state_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_lic_state_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_lic_state_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'tot_injry_cnt' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE tot_injry_cnt IS NULL) AS null_count, count(*) FILTER (WHERE tot_injry_cnt = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(tot_injry_cnt, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'death_cnt' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE death_cnt IS NULL) AS null_count, count(*) FILTER (WHERE death_cnt = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(death_cnt, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'fin_resp_type_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE fin_resp_type_id IS NULL) AS null_count, count(*) FILTER (WHERE fin_resp_type_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(fin_resp_type_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_dmag_scl_1_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_dmag_scl_1_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_dmag_scl_1_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_dmag_scl_1_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'veh_dmag_scl_2_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE veh_dmag_scl_2_id IS NULL) AS null_count, count(*) FILTER (WHERE veh_dmag_scl_2_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(veh_dmag_scl_2_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'contrib_factr_1_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE contrib_factr_1_id IS NULL) AS null_count, count(*) FILTER (WHERE contrib_factr_1_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(contrib_factr_1_id, ' *')) AS blank_count
FROM units
UNION ALL
SELECT 'persons' AS table_name, 'crash_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE crash_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'unit_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE unit_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_type_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_type_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_type_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_type_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_injry_sev_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_injry_sev_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_injry_sev_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_injry_sev_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_age' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_age IS NULL) AS null_count, count(*) FILTER (WHERE prsn_age = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_age, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_ethnicity_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_ethnicity_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_ethnicity_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_ethnicity_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_gndr_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_gndr_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_gndr_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_gndr_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_alc_rslt_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_alc_rslt_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_alc_rslt_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_alc_rslt_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'prsn_drg_rslt_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_drg_rslt_id IS NULL) AS null_count, count(*) FILTER (WHERE prsn_drg_rslt_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(prsn_drg_rslt_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'drvr_lic_type_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE drvr_lic_type_id IS NULL) AS null_count, count(*) FILTER (WHERE drvr_lic_type_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(drvr_lic_type_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'drvr_lic_state_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE drvr_lic_state_id IS NULL) AS null_count, count(*) FILTER (WHERE drvr_lic_state_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(drvr_lic_state_id, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'drvr_zip' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE drvr_zip IS NULL) AS null_count, count(*) FILTER (WHERE drvr_zip = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(drvr_zip, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'tot_injry_cnt' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE tot_injry_cnt IS NULL) AS null_count, count(*) FILTER (WHERE tot_injry_cnt = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(tot_injry_cnt, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'death_cnt' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE death_cnt IS NULL) AS null_count, count(*) FILTER (WHERE death_cnt = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(death_cnt, ' *')) AS blank_count
FROM persons
UNION ALL
SELECT 'damages' AS table_name, 'crash_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE crash_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM damages
UNION ALL
SELECT 'damages' AS table_name, 'damaged_property' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE damaged_property IS NULL) AS null_count, count(*) FILTER (WHERE damaged_property = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(damaged_property, ' *')) AS blank_count
FROM damages
UNION ALL
SELECT 'restrictions' AS table_name, 'crash_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE crash_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM restrictions
UNION ALL
SELECT 'restrictions' AS table_name, 'unit_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE unit_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM restrictions
UNION ALL
SELECT 'restrictions' AS table_name, 'prsn_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM restrictions
UNION ALL
SELECT 'restrictions' AS table_name, 'drvr_lic_restric_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE drvr_lic_restric_id IS NULL) AS null_count, count(*) FILTER (WHERE drvr_lic_restric_id = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(drvr_lic_restric_id, ' *')) AS blank_count
FROM restrictions
UNION ALL
SELECT 'charges' AS table_name, 'crash_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE crash_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM charges
UNION ALL
SELECT 'charges' AS table_name, 'unit_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE unit_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM charges
UNION ALL
SELECT 'charges' AS table_name, 'prsn_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE prsn_nbr IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS blank_count
FROM charges
UNION ALL
SELECT 'charges' AS table_name, 'charge' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE charge IS NULL) AS null_count, count(*) FILTER (WHERE charge = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(charge, ' *')) AS blank_count
FROM charges
UNION ALL
SELECT 'charges' AS table_name, 'citation_nbr' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE citation_nbr IS NULL) AS null_count, count(*) FILTER (WHERE citation_nbr = 'NA') AS na_count, count(*) FILTER (WHERE regexp_full_match(citation_nbr, ' *')) AS blank_count
FROM charges
