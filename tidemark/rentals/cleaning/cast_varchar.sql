SELECT prop_id, mkt_cd AS raw_text, if(length(mkt_cd) > 10, NULL, mkt_cd) AS converted,
       if(length(mkt_cd) > 10, 'too_long', NULL) AS fault
FROM raw_property_import
