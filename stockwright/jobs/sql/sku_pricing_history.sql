SELECT
    * EXCLUDE (extracted_at), extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY sku_id ORDER BY extracted_at) AS valid_to
FROM (
    SELECT *
    FROM (SELECT DISTINCT * FROM sku_extracts)
    QUALIFY [unit_cost, selling_price, storage_cost_per_unit_per_day] IS DISTINCT FROM
        lag([unit_cost, selling_price, storage_cost_per_unit_per_day])
        OVER (PARTITION BY sku_id ORDER BY extracted_at)
)
