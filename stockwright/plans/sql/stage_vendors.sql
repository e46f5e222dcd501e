SELECT * REPLACE (contract_start_date::DATE AS contract_start_date) FROM dim_vendors
