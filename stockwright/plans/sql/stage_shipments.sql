SELECT
    * REPLACE (
        promised_date::DATE AS promised_date,
        shipped_date::DATE AS shipped_date,
        delivered_date::DATE AS delivered_date
    ),
    (delivered_date::DATE - shipped_date::DATE)::INT AS transit_days,
    (delivered_date::DATE - promised_date::DATE)::INT AS delivery_offset_days
FROM fact_shipments
