SELECT
    * EXCLUDE (extracted_at, terms) REPLACE (contract_start_date::DATE AS contract_start_date),
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY vendor_id ORDER BY extracted_at) AS valid_to
FROM (
    SELECT
        *,
        [contract_lead_time_days, lead_time_variance_days, payment_terms_days, defect_rate] AS terms
    FROM (SELECT DISTINCT * FROM vendor_extracts)
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY vendor_id ORDER BY extracted_at)
)
